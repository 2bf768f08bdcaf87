"""Promotion codes: each user's first recorded code and its campaign family."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.functions.exprs import promo_family


def first_promo(promos: DataFrame) -> DataFrame:
    """Per user: the code of their lowest-row_seq promo row, kept even when null."""
    return promos.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min_by("promo_code", "row_seq").alias("promo_code"), F.lit(True).alias("_has_row"))


def with_promo_family(users: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """has_promo and promo_family from promo_code (no code means 'No promo recorded')."""
    return (users.withColumn("has_promo", F.col("promo_code").isNotNull())
            .withColumn("promo_family", promo_family("promo_code", cfg.promo_rules)))


def promo_code_catalog(promos: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per lowercased code: family, raw spellings, rows, users, and users whose first row has it."""
    coded = promos.where(F.col("promo_code").isNotNull()).withColumn("code_lower", F.lower("promo_code"))
    cat = coded.groupBy("code_lower").agg(
        F.count_distinct("promo_code").alias("spellings"), F.count("*").alias("rows"),
        F.count_distinct("user_id").alias("users"))
    firsts = (first_promo(promos).where(F.col("promo_code").isNotNull())
              .groupBy(F.lower("promo_code").alias("code_lower")).agg(F.count("*").alias("first_code_users")))
    return (cat.join(firsts, "code_lower", "left")
            .select("code_lower", promo_family("code_lower", cfg.promo_rules).alias("promo_family"), "spellings",
                    "rows", "users", F.coalesce("first_code_users", F.lit(0)).cast("long").alias("first_code_users")))
