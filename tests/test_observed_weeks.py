"""Weeks, streaks, event streams and CSV headers on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from churnwise.operators.sequences import active_week_streaks
from churnwise.operators.weekly import observed_values_by_column, weekly_observed_values, weekly_status
from churnwise.sources.csv_exports import read_csv_export, unparsable_values
from churnwise.sources.exports import EXPORT_SCHEMAS
from churnwise.streaming.jobs import weekly_event_counts

MONDAY = dt.date(2024, 1, 1)
SUBS = ("row_seq long, user_id long, date_week date, subscription_status string, action string, action_detail string, "
        "audience_segment string, first_subscription_datetime string")


def day(n: int) -> dt.date:
    return MONDAY + dt.timedelta(n)


def test_gaps_that_cancel_out_do_not_join_streaks(spark):
    rows = spark.createDataFrame([(1, day(0), 1.0), (1, day(3), 1.0), (1, day(14), 1.0), (2, day(0), 1.0), (2, day(7), 2.0)],
                                 "user_id long, date_week date, pageviews double")
    got = {r["user_id"]: (r["active_weeks"], r["streaks"], r["longest_streak"]) for r in active_week_streaks(rows).collect()}
    assert got == {1: (3, 3, 1), 2: (2, 1, 2)}


def test_weeks_known_only_through_null_statuses_are_absent(spark):
    subs = spark.createDataFrame([(1, 1, day(0), None, None, None, None, None), (2, 1, day(7), "Active", None, None, None, None),
                                  (3, 2, day(7), None, None, None, None, None)], SUBS)
    assert [(r["date_week"], r["users_active"]) for r in weekly_status(subs).collect()] == [(day(7), 1)]


def test_undeclared_values_are_counted(spark):
    subs = spark.createDataFrame([(1, 1, day(0), "Paused", None, None, None, None), (2, 1, day(7), None, "Pause", None, None, None),
                                  (3, 1, day(7), None, "Churn", "Moved", None, None)], SUBS)
    metrics = spark.createDataFrame([(day(14),)], "date_week date")
    funnel = spark.createDataFrame([], "date_week date, step_number int")
    observed = weekly_observed_values(subs, metrics, funnel)
    got = {(r["date_week"], r["kind"], r["value"]): r["n_rows"] for r in observed.collect()}
    assert len(got) == 12 and sum(got.values()) == 4
    assert got[day(0), "status", "Paused"] == got[day(7), "churn_type", "Moved"] == 1 and got[day(14), "action", "Pause"] == 0
    assert observed_values_by_column(observed).columns == ["date_week", "action: Churn", "action: Pause", "churn_type: Moved", "status: Paused"]


def test_event_stream_loses_no_row_and_closes_weeks(spark, tmp_path):
    schema = EXPORT_SCHEMAS["churners"]

    def deliver(name: str, *rows: tuple[int, int]) -> None:
        values = [{"row_seq": i, "user_g_a_week__date_week": day(week), "user_g_a_week__action": "New",
                   "loaded_at": dt.datetime(2024, 1, 1) + dt.timedelta(landed)} for i, (week, landed) in enumerate(rows)]
        full = [tuple(v.get(f.name) for f in schema.fields) for v in values]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/churners")

    def counts() -> dict:
        table = weekly_event_counts(spark, f"{tmp_path}/in", f"{tmp_path}/work")
        return {r["date_week"]: (r["events"], r["late_dropped"], r["closed"]) for r in table.collect()}

    deliver("a", (0, 1), (28, 40))
    assert counts() == {day(0): (1, 0, True), day(28): (1, 0, False)}
    deliver("b", (0, 2), (7, 8), (0, 36))  # on time but delivered after newer rows, and one row too late
    assert counts() == {day(0): (2, 1, True), day(7): (1, 0, False), day(28): (1, 0, False)}


def test_csv_columns_are_found_by_header(spark, tmp_path):
    (tmp_path / "promo.csv").write_text("user_id,promo_code,row_seq\n7,SPRING,3\nx,FALL,4\n")
    rows = read_csv_export(spark, str(tmp_path / "promo.csv"), "promo_codes").collect()
    assert [(r["row_seq"], r["user_id"], r["promo_code"]) for r in rows] == [(3, 7, "SPRING"), (4, None, "FALL")]
    bad = {r["column_name"]: r["n_values"] for r in unparsable_values(spark, str(tmp_path / "promo.csv"), "promo_codes").collect()}
    assert bad == {"row_seq": 0, "user_id": 1, "promo_code": 0}


def test_malformed_week_stops_the_read(spark, tmp_path):
    (tmp_path / "funnel.csv").write_text("user_id,date_week,step_number,cancel_reason\n7,someday,1,\n")
    with pytest.raises(PySparkException, match="not a week"):
        read_csv_export(spark, str(tmp_path / "funnel.csv"), "cancel_funnel").collect()
