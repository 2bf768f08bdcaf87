"""The batch run publishes what the single tables return, and readers see complete runs only."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnwise.plans import publish, tables


def _as_text(df):
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


@pytest.fixture(scope="module")
def run(spark, odd):
    root = tempfile.mkdtemp(prefix="published-")
    return root, {r.output_name: r.rows_written for r in publish.publish_all(spark, odd, root).collect()}


@pytest.mark.parametrize("name", ["weekly_summary", "funnel_summary", "cancel_reasons_clean", "qa_scorecard",
                                  "churn_by_promo_family", "tenure_distribution", "quarantined_rows"])
def test_published_tables_equal_their_queries(spark, odd, run, name):
    root, counts = run
    got, want = publish.read_output(spark, root, name), _as_text(getattr(tables, name)(spark, odd))
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert name == "quarantined_rows" or counts[name] == want.count()


def test_a_stopped_run_is_not_read(spark, run):
    root, _ = run
    newest = publish.latest_run(spark, root)
    os.makedirs(f"{root}/runs/99990101T000000000000Z-stopped/user_level")
    assert publish.latest_run(spark, root) == newest
