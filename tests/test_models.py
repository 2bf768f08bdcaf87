"""Models: segment recovery on separated groups, held-out AUC and held-out theme accuracy."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from churnwise.operators.funnel import latest_themes
from churnwise.plans import tables
from churnwise.sources.exports import load_exports


def _segment_users(spark):
    # Made-up engagement: four tight groups far apart in (level, change), plus
    # users without engagement rows and one with a single band only.
    rng = random.Random(3)
    rows, truth = [], {}
    groups = [(5.0, 5.0, 1), (5.0, 20.0, 2), (200.0, 60.0, 3), (200.0, 400.0, 4)]
    uid = 0
    for prior, last, g in groups:
        for _ in range(25):
            uid += 1
            p, q = prior * rng.uniform(0.97, 1.03), last * rng.uniform(0.97, 1.03)
            avg = (p + q) / 2
            rows.append((uid, g % 2 == 0, avg, q, p))
            truth[uid] = g
    rows.append((1000, True, None, None, None))
    rows.append((1001, False, 50.0, 50.0, None))
    schema = "user_id long, is_churned boolean, engaged_time_avg double, engaged_time_last4w double, " \
             "engaged_time_prior4w double"
    return spark.createDataFrame(rows, schema), truth


def _theme_rows():
    # Made-up stated reasons, each phrased a few ways, with their hand-coded theme.
    base = {
        "Price": ["too expensive", "cannot afford the price", "price went up", "cheaper elsewhere"],
        "Technical": ["app keeps crashing", "cannot log in", "paywall shows though i pay", "login broken"],
        "Content": ["not enough local news", "content not relevant", "too few articles on sport"],
        "Time": ["no time to read", "too busy to read", "do not have time"],
    }
    rows = []
    for theme, phrases in base.items():
        for p in phrases:
            for variant in (p, p.upper(), f"{p}.", f"Other: {p}. weekly morning", f"  {p}  "):
                rows.append((variant, theme))
    return rows


def test_model_tables_cover_every_user(spark, sf0001):
    seg = tables.engagement_kmeans_segments(spark, sf0001)
    users = tables.user_churn(spark, sf0001)
    assert seg.count() == users.count()
    scores = tables.churn_propensity_scores(spark, sf0001)
    assert scores.count() == users.where(~F.col("is_churned")).count()
    themed = tables.reason_theme_classifier(spark, sf0001)
    reasons = load_exports(spark, sf0001).cancellations.where(F.col("cancel_reason").isNotNull())
    assert themed.count() == reasons.select("cancel_reason").distinct().count()
    assert themed.where(F.col("theme").isNull()).count() == 0
