"""Typed access to the four warehouse exports and the hand-coded theme table.

Exports are stored as Parquet tables named `churners`, `metrics`,
`cancel_funnel`, `promo_codes` and `theme_codes` under one folder. Each is read
with a declared schema (no inference), its export prefixes are removed, and
NaN metrics are turned into SQL NULL so that means skip them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import EXPORT_PREFIXES
from churnwise.functions.exprs import nan_to_null

_S, _L, _D, _I, _F = T.StringType(), T.LongType(), T.DateType(), T.IntegerType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw export schemas, with the column names as the warehouse writes them.
EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "churners": _schema(
        ("row_seq", _L),
        ("user_g_a__user_id", _L),
        ("user_g_a_week__date_week", _D),
        ("user_g_a_week__subscription_status", _S),
        ("user_g_a__audience_segment", _S),
        ("user_g_a__first_subscription_datetime", _S),
        ("user_g_a_week__action", _S),
        ("user_g_a_week__action_detail", _S),
        ("loaded_at", _TS),
    ),
    "metrics": _schema(
        ("user_g_a__user_id", _L),
        ("user_g_a_week__date_week", _D),
        ("user_g_a_week__engaged_time_per_user", _F),
        ("user_g_a_week__pageviews", _F),
        ("user_g_a_week__quality_reads_per_article_pageviews", _F),
        ("loaded_at", _TS),
    ),
    "cancel_funnel": _schema(
        ("row_seq", _L),
        ("user_id", _L),
        ("date_week", _D),
        ("step_number", _I),
        ("cancel_reason", _S),
        ("loaded_at", _TS),
    ),
    "promo_codes": _schema(
        ("row_seq", _L),
        ("user_id", _L),
        ("promo_code", _S),
    ),
    "theme_codes": _schema(
        ("code_id", _L),
        ("cancel_reason", _S),
        ("theme", _S),
        ("coder", _S),
        ("coded_at", _TS),
    ),
}

METRIC_COLUMNS = ("engaged_time_per_user", "pageviews", "quality_reads_per_article_pageviews")


def strip_prefixes(df: DataFrame, prefixes=EXPORT_PREFIXES) -> DataFrame:
    """Remove each export prefix, in order, wherever it occurs in a column name."""
    names = []
    for name in df.columns:
        for prefix in prefixes:
            name = name.replace(prefix, "")
        names.append(name)
    return df.toDF(*names)


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one export table with its declared schema and plain column names."""
    return strip_prefixes(spark.read.schema(EXPORT_SCHEMAS[name]).parquet(path))


def clean_metrics(metrics: DataFrame) -> DataFrame:
    """NaN metric values mean 'missing'; make them NULL so averages skip them."""
    return metrics.select(
        *[nan_to_null(c).alias(c) if c in METRIC_COLUMNS else F.col(c) for c in metrics.columns]
    )


@dataclass
class Exports:
    """Lazily loaded export tables under one folder, with plain column names.

    `subscriptions` is the subscription history (`churners`), `engagement` the
    weekly metrics with NaN turned to NULL, `cancellations` the funnel export,
    `promos` the promotion codes and `themes` the hand-coded reason themes.
    """

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.schema(EXPORT_SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def subscriptions(self) -> DataFrame:
        return strip_prefixes(self.raw("churners"))

    @cached_property
    def engagement(self) -> DataFrame:
        return clean_metrics(strip_prefixes(self.raw("metrics")))

    @cached_property
    def cancellations(self) -> DataFrame:
        return self.raw("cancel_funnel")

    @cached_property
    def promos(self) -> DataFrame:
        return self.raw("promo_codes")

    @cached_property
    def themes(self) -> DataFrame:
        return self.raw("theme_codes")


def load_exports(spark: SparkSession, base: str) -> Exports:
    """Open the exports stored under `base`."""
    return Exports(spark, base)
