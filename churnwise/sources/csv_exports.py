"""Headed CSV exports as the warehouse delivers them, and CSV publication of the churn tables.

Exports arrive with prefixed column names, quoted text with doubled quotes,
line breaks inside quoted reasons, and textual nulls such as `N/A`. Every
column is read as text with the declared names, the null tokens become NULL,
and each column is then cast by name to its declared type.

An export may come as several files. They count in the order of their names, and each is read by its own header.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import NULL_TOKENS
from churnwise.operators.quantiles import checkpointed
from churnwise.sources.exports import EXPORT_SCHEMAS, Exports, strip_prefixes

# Exports with free text that may hold quoted line breaks; only these are read
# with multiLine, which stops a file from being split across tasks.
FREE_TEXT_EXPORTS = ("churners", "cancel_funnel", "promo_codes", "theme_codes")

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# CSV writer options that keep text exactly: doubled quotes, white space kept, empty text as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def null_tokens_to_null(c, tokens=NULL_TOKENS):
    """Text equal to one of the missing-value tokens becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(*tokens), col)


def read_csv_export(spark: SparkSession, path: str, name: str, multi_line: bool | None = None) -> DataFrame:
    """`typed_csv_export` with plain column names."""
    return strip_prefixes(typed_csv_export(spark, path, name, multi_line))


def typed_csv_export(spark: SparkSession, path: str, name: str, multi_line: bool | None = None) -> DataFrame:
    """Read one headed CSV export, a file or a folder of them, into its declared columns and types.

    Columns are found by their header, in any order. Where `row_seq` is missing, rows are numbered by file and place in
    the file; other missing columns are null. A week that is no date stops the read; other values that don't parse
    become null and are counted by `unparsable_values`.
    """
    raw = read_csv_text(spark, path, name, multi_line)
    typed = []
    for f in EXPORT_SCHEMAS[name].fields:
        if f.name not in raw.columns:
            missing = F.col(PLACE) if f.name == "row_seq" else F.lit(None)
            typed.append(missing.cast(f.dataType).alias(f.name))
            continue
        text = null_tokens_to_null(f.name)
        value = text.try_cast(f.dataType)
        if f.name.endswith("date_week"):
            value = F.when(text.isNotNull() & value.isNull(), F.raise_error(F.concat(
                F.lit(f"{name}: not a week: "), text)).cast(f.dataType)).otherwise(value)
        typed.append(value.alias(f.name))
    return raw.select(*typed)


def unparsable_values(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Per column of one CSV export: how many values are neither missing nor of the declared type."""
    raw = read_csv_text(spark, path, name)
    known = [f for f in EXPORT_SCHEMAS[name].fields if f.name in raw.columns]
    bad = [F.count_if(null_tokens_to_null(f.name).isNotNull() & null_tokens_to_null(f.name).try_cast(f.dataType).isNull())
           .alias(f.name) for f in known]
    return raw.agg(*bad).unpivot([], [f.name for f in known], "column_name", "n_values")


#: Column of `read_csv_text` that orders rows by file name and place in the file: the file's number, then 33 bits for the row.
PLACE, PLACE_BITS = "_place", 33


def _first_line(spark: SparkSession, file: str) -> str:
    """The header of one file, decompressed where its name says so."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        plain = codec.createInputStream(stream) if codec is not None else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def read_csv_text(spark: SparkSession, path: str, name: str, multi_line: bool | None = None) -> DataFrame:
    """One headed CSV export as text, with the columns that its headers name, and `PLACE`.

    Files are grouped by header, so each is read by its own. `PLACE` needs whole files, so it is null where they may be
    split, which only exports without `row_seq` are.
    """
    multi = name in FREE_TEXT_EXPORTS if multi_line is None else multi_line
    files = sorted(spark.read.text(path).inputFiles())
    alike: dict[tuple[str, ...], list[int]] = defaultdict(list)
    for number, file in enumerate(files):
        if header := tuple(next(csv.reader([_first_line(spark, file)]), ())):
            alike[header].append(number)
    if not alike:
        raise ValueError(f"no CSV file with a header in {path}")

    def read(header: tuple[str, ...], numbers: list[int]) -> DataFrame:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        jvm = spark.sparkContext._jvm
        paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(files[n])).toString() for n in numbers]
        rows = spark.read.schema(schema).options(
            header="true", escape='"', quote='"', multiLine=str(multi).lower(), ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false", nullValue="\u0000", emptyValue="", mode="PERMISSIVE").csv(paths)
        if not multi:
            return rows.withColumn(PLACE, F.lit(None).cast("long"))
        # Within a task ids rise in the order of reading, and a task reads each of its files from start to end.
        row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
        rows = rows.select("*", F.input_file_name().alias("_file"), row.alias("_row"))
        known = spark.createDataFrame([(files[n], n) for n in numbers], "_file string, _number long")
        place = F.shiftleft("_number", PLACE_BITS).bitwiseOR(F.col("_row"))
        # One row per file: broadcast, so that rows stay where they were read instead of gathering by file.
        return rows.join(F.broadcast(known), "_file", "left").withColumn(PLACE, F.coalesce(place, F.raise_error(F.concat(
            F.lit("not listed before: "), "_file")).cast("long"))).drop("_file", "_number", "_row")

    parts = [read(header, numbers) for header, numbers in alike.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


class CsvExports(Exports):
    """The exports of a CSV delivery: under `base`, a folder of headed files for each table, or one file, by its name."""

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}{{,.csv}}"

    def raw(self, name: str) -> DataFrame:
        return typed_csv_export(self.spark, self.path(name), name)

    def unparsable(self, names: tuple[str, ...]) -> DataFrame:
        """Counts of `unparsable_values` for several tables, with their `table_name`."""
        parts = [unparsable_values(self.spark, self.path(n), n).select(F.lit(n).alias("table_name"), "*") for n in names]
        return reduce(DataFrame.unionByName, parts)


def expected_from_source(source: DataFrame, name: str) -> DataFrame:
    """What an exact CSV round trip of `source` must give: null tokens as NULL, NaN as NULL."""
    schema = EXPORT_SCHEMAS[name]
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = null_tokens_to_null(c)
        elif isinstance(f.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return strip_prefixes(source.select(*cols))


#: Groups of rows whose checksums are compared.
GROUPS = 1 << 12


def _checksums(rows: DataFrame) -> DataFrame:
    """`rows` with their `group` and four numbers of 32 bits that tell different rows apart."""
    # Hashes pass over nulls, so where they are counts as well.
    values = [F.col(c) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
    hashes = rows.select("*", F.xxhash64(F.lit(1), *values).alias("_a"), F.xxhash64(F.lit(2), *values).alias("_b"))
    halves = [half for h in ("_a", "_b") for half in (F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    return hashes.select(*rows.columns, F.pmod("_a", F.lit(GROUPS)).alias("group"), *[h.alias(f"sum{i}") for i, h in enumerate(halves)])


def differing_rows(got: DataFrame, want: DataFrame) -> tuple[int, int]:
    """How many rows `got` has, and how many of either side the other lacks, whichever are more; repeats count.

    Rows are dealt into groups by their content, and only groups whose checksums differ are compared row by row, so
    equal tables are read once and hardly shuffled.
    """
    got, want = _checksums(got), _checksums(want)
    sums = [f"sum{i}" for i in range(4)]
    signed = got.select("group", F.lit(1).alias("side"), *sums).unionByName(
        want.select("group", F.lit(-1).alias("side"), *[(-F.col(c)).alias(c) for c in sums]))
    groups = checkpointed(signed.groupBy("group").agg(
        F.count_if(F.col("side") == 1).alias("rows"), *[F.sum(c).alias(c) for c in ("side", *sums)]))
    n_rows = groups.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    unequal = groups.where(" or ".join(f"{c} <> 0" for c in ("side", *sums))).select("group")
    if unequal.isEmpty():
        return n_rows, 0
    got, want = (side.join(F.broadcast(unequal), "group", "left_semi").drop("group", *sums) for side in (got, want))
    return n_rows, max(got.exceptAll(want).count(), want.exceptAll(got).count())


def ingest_report(spark: SparkSession, csv_root: str, source_root: str,
                  names=("churners", "metrics", "cancel_funnel", "promo_codes")) -> DataFrame:
    """Per export: rows read from CSV and rows that differ from the typed source table, by `differing_rows`.

    0 differing rows means the ingest reproduced every source row.
    """
    report = []
    for name in names:
        got = read_csv_export(spark, f"{csv_root.rstrip('/')}/{name}", name)
        want = expected_from_source(spark.read.schema(EXPORT_SCHEMAS[name]).parquet(
            f"{source_root.rstrip('/')}/{name}.parquet"), name)
        report.append((name, *differing_rows(got, want)))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_differing bigint")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV part files, replacing what is at `path`."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_published_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `write_csv` back as text columns: nothing between commas is null, `""` is empty text."""
    return (spark.read.options(header="true", escape='"', quote='"', multiLine="true", nullValue="\0null",
                               ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .csv(path))
