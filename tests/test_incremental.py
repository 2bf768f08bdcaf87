"""Merging load batches gives, at every boundary, the table rebuilt from the rows loaded so far."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from churnwise.plans import incremental
from churnwise.plans.incremental import ExportsUpTo, batch_boundaries, merge_batch, read_version, version_path
from churnwise.plans.users import publish_user_level, user_features
from churnwise.sources.exports import EXPORT_SCHEMAS, Exports


def _same(a, b):
    cols = b.columns
    return a.select(cols).exceptAll(b).count() == 0 and b.exceptAll(a.select(cols)).count() == 0


def test_each_boundary_matches_a_rebuild(spark, sf0001):
    store = tempfile.mkdtemp(prefix="store-")
    bounds = batch_boundaries(spark, sf0001, 3)
    previous = None
    for t in bounds:
        merged = merge_batch(spark, sf0001, store, t, previous)
        rebuilt = publish_user_level(user_features(ExportsUpTo(spark, sf0001, upto=t)))
        assert _same(merged, rebuilt)
        previous = t


def test_rerunning_a_merged_batch_changes_nothing(spark, sf0001):
    store = tempfile.mkdtemp(prefix="store-")
    b1, b2 = batch_boundaries(spark, sf0001, 2)
    merge_batch(spark, sf0001, store, b1)
    first = merge_batch(spark, sf0001, store, b2, b1).cache()
    first.count()
    again = merge_batch(spark, sf0001, store, b2, b1)
    assert _same(again, first)
    assert read_version(spark, store, b2).count() == first.count()


def test_a_merge_that_was_stopped_is_not_read(spark, sf0001):
    store = tempfile.mkdtemp(prefix="store-")
    b1 = batch_boundaries(spark, sf0001, 2)[0]
    spark.range(3).write.parquet(f"{version_path(store, b1)}/stopped")
    with pytest.raises(FileNotFoundError):
        read_version(spark, store, b1)
    merged = merge_batch(spark, sf0001, store, b1)
    assert "is_churned" in merged.columns and _same(read_version(spark, store, b1), merged)


def test_the_last_batch_holds_every_row_in_any_time_zone(spark, sf0001):
    last = batch_boundaries(spark, sf0001, 2)[-1]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for name in ("churners", "metrics", "cancel_funnel"):
            upto = ExportsUpTo(spark, sf0001, upto=last)
            assert upto.raw(name).count() == Exports(spark, sf0001).raw(name).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_merge_reads_the_subscription_rows_of_touched_users_once(spark, sf0001, monkeypatch):
    store, plans, real = tempfile.mkdtemp(prefix="store-"), [], incremental.checkpointed

    def noted(df):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        plans.append([leaves.apply(i).toString() for i in range(leaves.size())])
        return real(df)

    b1, b2 = batch_boundaries(spark, sf0001, 2)
    merge_batch(spark, sf0001, store, b1)
    monkeypatch.setattr(incremental, "checkpointed", noted)
    merge_batch(spark, sf0001, store, b2, b1)
    merged = plans[-1]
    assert not [leaf for leaf in merged if leaf.startswith("Relation") and "user_g_a__audience_segment" in leaf]
    assert [leaf for leaf in merged if leaf.startswith("InMemoryRelation") and "audience_segment" in leaf]


def test_null_users_repeats_and_users_without_subscription_rows_merge_as_in_a_rebuild(spark, tmp_path):
    early, late = dt.datetime(2024, 1, 10), dt.datetime(2024, 2, 10)
    week, later = dt.date(2024, 1, 1), dt.date(2024, 2, 5)
    state = ("Active", "Core", "2023-01-01", None, None)
    rows = {
        # Made-up rows: user 1 comes twice, user 3 only with the second batch, one row has no user and one no week.
        "churners": [(1, 1, week, *state, early), (2, 1, week, *state, early), (3, None, week, *state, early),
                     (4, 2, None, *state, early), (5, 1, later, "Churn", None, None, "Churn", "Active Churn", late),
                     (6, 3, later, *state, late), (7, None, later, *state, late)],
        "metrics": [(1, week, 10.0, 2.0, 0.5, early), (9, week, 4.0, 1.0, 0.5, early), (2, later, 6.0, 3.0, 0.25, late)],
        "cancel_funnel": [(1, 2, week, 3, "too dear", early), (2, None, week, 1, None, early), (3, 9, later, 2, None, late)],
        "promo_codes": [(1, 2, "SPRING"), (2, 2, "SUMMER"), (3, 9, "NOBODY")],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, EXPORT_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    previous, users = None, []
    for t in (early, late):
        merged = merge_batch(spark, str(tmp_path), f"{tmp_path}/store", t, previous)
        assert _same(merged, publish_user_level(user_features(ExportsUpTo(spark, str(tmp_path), upto=t))))
        users.append(sorted(r["user_id"] for r in merged.collect()))
        previous = t
    assert users == [[1, 2], [1, 2, 3]]
