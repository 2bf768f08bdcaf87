"""The report of changes between two runs, against the per-subscriber table stated in SQL for each of them."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

from churnwise.plans import tables
from churnwise.plans.changes import REVIEWED, changed_values
from churnwise.plans.sql import statement
from tests.compare import TABLES


def users_as_of(base: str, t: str) -> dict[int, dict]:
    con = duckdb.connect()
    for name in TABLES:
        loaded = f"where loaded_at < '{t}'" if name in ("churners", "metrics", "cancel_funnel") else ""
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(base, name)}.parquet') {loaded}")
    shown = ", ".join(f"cast({c} as varchar) as {c}" for c in REVIEWED)
    rows = con.execute(f"select user_id, {shown} from ({statement('user_level')})").fetchall()
    return {user: dict(zip(REVIEWED, values)) for user, *values in rows}


def test_report_equals_both_tables_compared(spark, sf001):
    old, new = users_as_of(sf001, "2024-11-01"), users_as_of(sf001, "2024-12-01")
    want = {(user, column, user not in old, old.get(user, {}).get(column), value)
            for user, row in new.items() for column, value in row.items() if old.get(user, {}).get(column) != value}
    got = {tuple(r) for r in tables.run_change_report(spark, sf001).collect()}
    assert got == want
    # Edges move with every load, so tiers change for users without new rows.
    assert any(column == "engagement_tier" and not is_new for _, column, is_new, *_ in got)


def test_load_boundaries_hold_in_any_time_zone(spark, sf0001):
    times = dt.datetime(2024, 6, 1, 3), dt.datetime(2024, 6, 3, 3)
    want = {tuple(r) for r in tables.run_change_report(spark, sf0001, *times).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {tuple(r) for r in tables.run_change_report(spark, sf0001, *times).collect()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_changed_values(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", True), (3, None, False)], "user_id long, name string, flag boolean")
    new = spark.createDataFrame([(1, "a", True), (3, None, False), (4, "", None)], "user_id long, name string, flag boolean")
    assert sorted(map(tuple, changed_values(old, new).collect())) == [
        (1, "flag", False, None, "true"), (2, "flag", False, "true", None), (2, "name", False, "b", None), (4, "name", True, None, "")]
