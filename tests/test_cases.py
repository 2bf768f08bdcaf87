"""Hand-worked cases: boundaries, ties and nulls, on small tables the tests build.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.functions.exprs import parse_start, promo_family, rnd, tenure_bucket, tenure_days
from churnwise.functions.text import reason_form_text
from churnwise.operators import funnel as fun
from churnwise.operators import lifecycle as life
from churnwise.operators.engagement import (assign_tiers, engagement_features, engagement_trajectory, engagement_user_weeks, tier_edges,
                                            weeks_before)
from churnwise.operators.promotions import first_promo, with_promo_family
from churnwise.operators.weekly import weekly_observed_values, weekly_status, weekly_summary
from churnwise.sources.exports import strip_prefixes

SUBS = ("row_seq long, user_id long, date_week date, subscription_status string, audience_segment string, "
        "first_subscription_datetime string, action string, action_detail string, loaded_at timestamp_ntz")
ENG = ("user_id long, date_week date, engaged_time_per_user double, pageviews double, "
       "quality_reads_per_article_pageviews double, loaded_at timestamp_ntz")
CAN = "row_seq long, user_id long, date_week date, step_number int, cancel_reason string, loaded_at timestamp_ntz"

W1, W2, W5 = dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 29)
T0 = dt.datetime(2024, 6, 1)


def subs(spark, rows):
    full = [(i + 1, *r, T0) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, SUBS)


def test_strip_prefixes(spark):
    df = spark.createDataFrame([(1, 2)], "user_g_a_week__date_week int, x_user_g_a__y int")
    assert strip_prefixes(df).columns == ["date_week", "x_y"]


def test_parse_start(spark):
    texts = ["2024-01-01 12:00:00", " 2024-01-01T12:00:00.5 ", "2024-01-01", "junk", "N/A", "2023-02-30",
             "01/02/2024", None, "2024-01-01 12:00:00.1234567"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_start("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 12, 0, 0, 500000), dt.datetime(2024, 1, 1),
                   None, None, None, None, None, None]


def test_parse_start_trims_unicode_spaces_at_either_end(spark):
    texts = ["\u30002024-01-01", "2024-01-01\t", "\xa0 2024-01-01 12:00:00\u2009", "2024-01-01\x1c",
             "\u200b2024-01-01", " ", "", "2024-01- 01"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_start("t")).collect()]
    # U+001C and U+200B are not Unicode white space, so those two stay unparsed.
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 12),
                   None, None, None, None, None]


def test_first_state_row_survives(spark):
    df = subs(spark, [(1, W1, "Active", "Core", None, None, None), (1, W1, "Churn", "Core", None, None, None)])
    rows = life.state_weeks(df).collect()
    assert [(r.user_id, r.subscription_status) for r in rows] == [(1, "Active")]


def test_profile_segment_and_churn_type(spark):
    df = subs(spark, [
        (1, W1, "Active", None, "2023-01-01 00:00:00", None, None),
        (1, W2, "Active", "Core", None, None, None),
        (1, W1, None, None, None, "Churn", None),
        (1, W5, None, None, None, "Churn", "Passive Churn"),
        (2, None, None, None, None, "Churn", "Active Churn"),
        (3, W1, "Churn", "Core", None, None, None),
        (4, W1, None, None, None, "Auto-renew", "Auto renew on"),
        (4, W1, None, None, None, "Auto-renew", "Auto renew off"),
    ])
    r = {x.user_id: x for x in life.subscriber_rollup(df).collect()}
    assert r[1].audience_segment == "Core" and r[1].first_week_seen == W1
    assert (r[1].churn_week, r[1].churn_type, r[1].n_churn_events) == (W1, "Passive Churn", 2)
    assert r[2].n_churn_events == 1 and r[2].churn_week is None
    assert r[3].weeks_churned == 1 and r[3].churn_week is None
    assert r[4].last_autorenew_state == "Auto renew off"


def test_tenure_days_and_buckets(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 12)),
                                (dt.date(2024, 4, 1), dt.datetime(2024, 1, 1, 12))], "w date, s timestamp_ntz")
    out = df.select(tenure_days("w", "s").alias("d")).withColumn("m", rnd(F.col("d") / F.lit(30.44), 1)) \
        .withColumn("b", tenure_bucket("d")).collect()
    assert [(r.d, r.m, r.b) for r in out] == [(-1, 0.0, "0-3m"), (90, 3.0, "0-3m")]
    days = spark.createDataFrame([(d,) for d in [360, 361, 375, 376, 1101, None]], "d long")
    assert [r[0] for r in days.select(tenure_bucket("d")).collect()] == [
        "11-12m", "~12m (renewal)", "~12m (renewal)", "12-13m", "36m+", None]


def test_promo_rules_and_first_row(spark):
    codes = spark.createDataFrame([(c,) for c in ["wbjan", "happyjan", "HappyRenew", "newbie", "trojanhorse", None]],
                                  "c string")
    assert [r[0] for r in codes.select(promo_family("c")).collect()] == [
        "Winback", "January campaign", "Seasonal sale", "Other campaign", "January campaign", "No promo recorded"]
    promos = spark.createDataFrame([(1, 7, None), (2, 7, "WB20")], "row_seq long, user_id long, promo_code string")
    r = with_promo_family(first_promo(promos)).collect()[0]
    assert (r.promo_code, r.has_promo, r.promo_family) == (None, False, "No promo recorded")


def test_last_reason_and_step(spark):
    can = spark.createDataFrame([(1, 9, W1, 2, "a", T0), (2, 9, W2, None, "b", T0)], CAN)
    r = fun.user_funnel_stats(can).collect()[0]
    assert (r.cancel_reason, r.reason_step, r.max_funnel_step, r.n_funnel_entries) == ("b", 2, 2, 1)


def test_lookback_bands(spark):
    ref = dt.date(2024, 6, 3)
    offsets = [-1, 0, 1, 4, 5, 8, 9, 12, 13]
    eng = spark.createDataFrame(
        [(1, ref - dt.timedelta(days=7 * o), float(o), float(o), None, T0) for o in offsets], ENG)
    users = spark.createDataFrame([(1, ref)], "user_id long, ref_week date")
    r = engagement_features(eng, users).collect()[0]
    assert (r.engaged_time_last4w, r.engaged_time_prior4w) == (2.5, 10.5)
    assert (r.weeks_with_data_last4w, r.weeks_with_data_prior4w) == (2, 2)


def test_week_offsets_round_to_nearest(spark):
    ref = dt.date(2024, 6, 3)
    df = spark.createDataFrame([(ref, ref - dt.timedelta(days=g)) for g in (3, 4, 31, 32)], "ref_week date, date_week date")
    assert [r[0] for r in df.select(weeks_before()).collect()] == [0, 1, 4, 5]


def test_active_week_rate(spark):
    from churnwise.operators.engagement import add_engagement_ratios
    eng = spark.createDataFrame([(1, W1, 1.0, 0.0, None, T0), (1, W1, 1.0, 3.0, None, T0),
                                 (1, W1, 1.0, None, None, T0)], ENG)
    users = spark.createDataFrame([(1, W5)], "user_id long, ref_week date")
    r = add_engagement_ratios(engagement_features(eng, users)).collect()[0]
    assert (r.pageviews_avg, r.weeks_observed, r.active_week_rate) == (1.5, 3, 0.333)


def test_engagement_change(spark):
    from churnwise.operators.engagement import add_engagement_ratios
    df = spark.createDataFrame([(5.0, 0.0, 1, 1), (5.0, 20.0, 1, 1)],
                               "engaged_time_last4w double, engaged_time_prior4w double, "
                               "weeks_with_any_pageview long, weeks_observed long")
    out = add_engagement_ratios(df).collect()
    assert [(r.engaged_time_delta, r.engaged_time_change_pct) for r in out] == [(5.0, None), (-15.0, -0.75)]


def test_rounding_half_even_like_numpy(spark):
    df = spark.createDataFrame([(0.0625,), (0.5015,), (-0.0001,)], "x double")
    assert [r[0] for r in df.select(rnd("x", 3)).collect()] == [0.062, 0.501, 0.0]


def test_funnel_conversion_and_dropoff(spark):
    rows = [(i, u, W1, s, None, T0) for i, (u, s) in enumerate(
        [(u, 2) for u in range(10)] + [(u, 3) for u in range(10)] + [(u, 5) for u in range(15)])]
    out = fun.funnel_summary(spark.createDataFrame(rows, CAN)).collect()
    assert [(r.pct_of_step1, r.step_to_step_dropoff) for r in out] == [(1.0, None), (1.0, 0.0), (1.5, -0.5)]
    empty = fun.funnel_summary(spark.createDataFrame([], CAN))
    assert empty.count() == 0 and len(empty.columns) == 5


def test_reason_counts_are_exact_strings(spark):
    can = spark.createDataFrame([(1, 1, W1, None, "Price", T0), (2, 1, W1, None, "Price", T0),
                                 (3, 2, W1, None, "price", T0)], CAN)
    got = {r.cancel_reason: (r.n_mentions, r.n_users) for r in fun.cancel_reasons_clean(can).collect()}
    assert got == {"Price": (2, 1), "price": (1, 1)}


@pytest.mark.parametrize("means,expected", [
    ([1, 2, 4, 8, 16, 32], ["Q1 lowest", "Q1 lowest", "Q2", "Q3", "Q4 highest", "Q4 highest"]),
    ([0, 0, 0, 0, 8], ["Q1 lowest"] * 4 + ["Q4 highest"]),
])
def test_engagement_tiers(spark, means, expected):
    users = spark.createDataFrame([(i, float(m)) for i, m in enumerate(means)] + [(99, None)],
                                  "user_id long, engaged_time_avg double")
    edges = tier_edges(users)
    tiers = assign_tiers(users, edges).orderBy("user_id").collect()
    assert [t.engagement_tier for t in tiers] == expected + [None]
    if means[0] == 1:
        e = edges.collect()[0]
        assert (e.users, e.q25, e.q50, e.q75) == (6, 2.5, 6.0, 14.0)


def test_week_with_only_funnel_rows(spark):
    s = subs(spark, [(1, W1, "Active", "Core", None, None, None)])
    eng = spark.createDataFrame([], ENG)
    can = spark.createDataFrame([(1, 1, W2, 1, None, T0)], CAN)
    rows = {r.date_week: r for r in weekly_summary(s, eng, can).collect()}
    r = rows[W2]
    assert (r.users_active, r.ev_Churn, r.funnel_users, r.engaged_time_avg, r.weekly_churn_rate) == (0, 0, 1, 0.0, None)


def test_reason_form():
    # Made-up reasons with case, no-break spaces, tabs, line breaks and trailing dots.
    assert reason_form_text("  Too Expensive.. ") == "too expensive"
    assert reason_form_text("Too\texpensive\n") == "too expensive"
    assert reason_form_text("ＴＯＯ expensive") == "too expensive"
    assert reason_form_text(" . ") == ""


def test_negative_tenure_and_event_only_users(spark):
    from churnwise.operators import reports as rep

    df = subs(spark, [
        # Start at noon, churn week at midnight of the same date: -1 day, so it counts.
        (1, W1, "Active", "Core", "2024-01-01 12:00:00", None, None),
        (1, W1, None, None, None, "Churn", "Active Churn"),
        # Churn a week after the start: not negative.
        (2, W1, "Active", "Core", "2023-12-25", None, None),
        (2, W1, None, None, None, "Churn", "Passive Churn"),
        # Only events, twice the same row: no dated state row.
        (3, W2, None, None, None, "New", None),
        (3, W2, None, None, None, "New", None),
        # A state row without a week does not count as a dated snapshot.
        (4, None, "Active", "Core", None, None, None),
        (4, W5, None, None, None, "Renew", None),
    ])
    users = life.with_tenure(life.subscriber_rollup(df))
    neg = rep.negative_tenure_users(users).collect()
    assert [(r.user_id, r.churn_week, r.tenure_days_at_churn) for r in neg] == [(1, W1, -1)]
    bare = sorted((r.user_id, r.event_rows, r.first_week_seen, r.last_week_seen)
                  for r in rep.users_without_state(users).collect())
    assert bare == [(3, 2, W2, W2), (4, 1, W5, W5)]


def test_week_status_counts_use_first_state_row(spark):
    df = subs(spark, [
        (1, W1, "Active", "Core", None, None, None),
        (1, W1, "Churn", "Core", None, None, None),
        (1, W2, "Churn", "Core", None, None, None),
        (1, W5, None, "Core", None, None, None),
        (1, None, "Active", "Core", None, None, None),
    ])
    r = life.subscriber_rollup(df).collect()[0]
    assert (r.weeks_active, r.weeks_churned) == (1, 1)


def test_trajectory_counts_users_once_per_offset_in_tasks_of_their_own_size(spark):
    # User 1 churned in W2, with two dates in the week before; user 2 is retained; user 3 is no subscriber.
    known = life.reference_weeks(subs(spark, [
        (1, W1, "Active", None, None, None, None), (1, W2, None, None, None, "Churn", None), (1, W5, "Churn", None, None, None, None),
        (2, W2, "Active", None, None, None, None), (None, W5, "Active", None, None, None, None)]))
    assert sorted(map(tuple, known.collect())) == [(1, True, W2), (2, False, W2)]
    eng = spark.createDataFrame([(1, W1, 2.0, 1.0, None, T0), (1, dt.date(2024, 1, 2), 4.0, None, None, T0), (1, W5, None, 3.0, None, T0),
                                 (2, W1, 5.0, 1.0, None, T0), (2, None, 9.0, 9.0, None, T0), (3, W1, 7.0, 7.0, None, T0)], ENG)
    found = engagement_trajectory(eng, known)
    assert sorted(map(tuple, found.collect())) == [(False, 1, 1, 1, 5.0, 1.0), (True, -3, 1, 1, None, 3.0), (True, 1, 2, 1, 3.0, 1.0)]
    # Dealt out by user into a set number of partitions, which are not merged into large ones.
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_observed_values_move_only_what_they_count(spark):
    rows = subs(spark, [(1, W1, "Active", "Core", "2024-01-01", None, None), (1, W1, "Churn", "Core", None, None, None)])
    found = weekly_observed_values(rows, spark.createDataFrame([], ENG), spark.createDataFrame([], CAN))
    assert [tuple(r) for r in found.collect()] == [(W1, "status", "Active", 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not any("audience_segment" in line for line in plan.splitlines() if "Aggregate" in line)


def test_shared_state_flags_give_the_same_counts_without_combining_rows_where_they_are_read(spark):
    rows = subs(spark, [(1, W1, "Active", None, None, None, None), (1, W1, "Churn", None, None, None, None), (1, W2, None, None, None, None, None),
                        (1, W2, "Active", None, None, None, None), (2, W1, "Churn", None, None, None, None), (2, None, "Active", None, None, None, None),
                        (None, W1, "Active", None, None, None, None), (None, W1, "Churn", None, None, None, None),
                        (3, W5, "Paused", None, None, None, None), (3, W1, None, None, None, "Churn", None)])
    flags = life.dated_state_flags(rows)
    by_user = sorted(map(tuple, life.week_status_counts(rows, flags).collect()))
    assert by_user == sorted(map(tuple, life.week_status_counts(rows).collect())) == [(1, 1, 0), (2, 0, 1), (3, 0, 0)]
    by_week = sorted(map(tuple, weekly_status(rows, flags=flags).collect()))
    assert by_week == sorted(map(tuple, weekly_status(rows).collect())) == [(W1, 2, 1), (W5, 0, 0)]
    # Below the shuffle, which comes last in the plan's text, nothing is held to be combined.
    plan = flags._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[-1]


def test_metrics_dealt_by_week_give_the_same_features_without_combining_rows_where_they_are_read(spark):
    # User 1 has a repeated row and a week without values, one row has no user and one no week.
    eng = spark.createDataFrame([(1, W1, 2.0, 1.0, 0.5, T0), (1, W1, 2.0, 1.0, 0.5, T0), (1, W2, None, None, None, T0),
                                 (2, None, 4.0, 0.0, None, T0), (None, W1, 8.0, 1.0, 0.5, T0)], ENG)
    ref = spark.createDataFrame([(1, W5), (2, None), (3, W5)], "user_id long, ref_week date")
    dealt = life.dealt_by_week(eng)
    found = sorted(map(tuple, engagement_features(dealt, ref).collect()))
    assert found == sorted(map(tuple, engagement_features(eng, ref).collect())) and [r[0] for r in found] == [1, 2]
    plan = engagement_user_weeks(dealt)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[-1]
