"""Tables kept in a store: every range of weeks is counted exactly, and merged months aren't merged again."""

from __future__ import annotations

import datetime as dt
import tempfile

from churnwise.operators.reach import rolling_users, users_between, weekly_returns
from churnwise.plans.tier_history import load_months, maintain_tier_edges, merge_month
from churnwise.sources.exports import load_exports

MONDAY = dt.date(2024, 1, 1)


def _week(n: int) -> dt.date:
    return MONDAY + dt.timedelta(days=7 * n)


def test_any_range_counts_each_user_once(spark):
    reads = [(1, 0, 2.0), (1, 0, 1.0), (1, 1, 1.0), (1, 5, 1.0), (2, 1, 3.0), (2, 2, 0.0), (3, 2, None), (None, 3, 1.0), (4, None, 1.0)]
    metrics = spark.createDataFrame([(u, None if w is None else _week(w), p) for u, w, p in reads],
                                    "user_id long, date_week date, pageviews double")
    subs = spark.createDataFrame([(1, 7, _week(0), None, "Active"), (2, 7, _week(0), None, "Churn"), (3, 8, _week(4), None, "Active")],
                                 "row_seq long, user_id long, date_week date, action string, subscription_status string")
    funnel = spark.createDataFrame([(7, _week(1), 2), (7, _week(6), None)], "user_id long, date_week date, step_number int")
    returns = weekly_returns(subs, metrics, funnel).cache()
    for first in (0, 1, 4):
        for last in range(first, 7, 2):
            readers = {u for u, w, p in reads if u and w is not None and p and first <= w <= last}
            subscribers = {u for u, w in ((7, 0), (8, 4)) if first <= w <= last}
            found = users_between(returns, _week(first - 1), _week(last)).first()
            assert tuple(found) == (len(readers), len(subscribers), int(first <= 1 <= last))
    rolled = rolling_users(returns, (2,)).orderBy("date_week").collect()
    assert [r["date_week"] for r in rolled] == [_week(n) for n in range(7)]  # weeks without activity too
    assert [r["readers"] for r in rolled] == [1, 2, 2, 0, 0, 1, 1]


def test_no_rows_give_no_weeks(spark, sf0001):
    ex = load_exports(spark, sf0001)
    empty = [t.where("false") for t in (ex.subscriptions, ex.engagement, ex.cancellations)]
    assert rolling_users(weekly_returns(*empty)).count() == 0


def test_a_merged_month_is_left_as_it_is(spark, sf0001):
    ex, store = load_exports(spark, sf0001), tempfile.mkdtemp(prefix="tiers-")
    first, second = load_months(ex)[:2]
    folders = [merge_month(ex, store, first), merge_month(ex, store, second, first)]
    assert folders == [merge_month(ex, store, first), merge_month(ex, store, second, first)]
    edges = maintain_tier_edges(ex, store).orderBy("load_month").collect()
    assert [r["load_month"] for r in edges] == [m.date() for m in load_months(ex)] and edges[0]["moved_users"] == 0
