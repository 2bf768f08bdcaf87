"""Stored rows of a stream are folded in parts that stay small however many there are."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from churnwise.streaming import jobs, upserts

WEEK = datetime.date(2024, 1, 1)


def _stored(spark) -> str:
    """Two batches of 400 subscribers with two weeks each; the second has a later status row and another churn."""
    table = tempfile.mkdtemp(prefix="stream-state-")
    for batch in range(2):
        rows = [(user, WEEK + datetime.timedelta(7 * week), (10 * batch + week, "Active" if batch == 0 else "Churn"), batch,
                 (10 * batch + week, f"action {batch}")) for user in range(400) for week in range(2)]
        upserts.write_batch_rows(spark.createDataFrame(rows, jobs.USER_STATE), table, batch)
    return table


def _current(spark, table: str):
    return upserts.current_rows(spark, table, ["user_id", "date_week"], jobs.USER_STATE, jobs.USER_FOLDS)


def test_more_stored_rows_are_folded_in_more_parts(spark, monkeypatch):
    table = _stored(spark)
    assert _current(spark, table).select(F.spark_partition_id()).distinct().count() == 1
    monkeypatch.setattr(upserts, "PART_BYTES", 1 << 10)
    current = _current(spark, table)
    assert current.count() == 800
    assert current.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_subscribers_are_made_of_stored_rows_in_one_shuffle(spark):
    users = jobs.users_from_state(_current(spark, _stored(spark)))
    assert users._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    last = WEEK + datetime.timedelta(7)
    assert sorted(map(tuple, users.collect())) == [(user, last, "Active", WEEK, 2, "action 1") for user in range(400)]
