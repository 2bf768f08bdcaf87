"""Lifecycles, churn features and warning signs on histories that the tests build; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from churnwise.operators import timelines
from tests.test_cases import CAN, ENG, SUBS

MONDAY = dt.date(2023, 1, 2)
LOADED = dt.datetime(2025, 1, 1)


def week(n: int) -> dt.date:
    return MONDAY + dt.timedelta(weeks=n)


def exports(spark, subs, engagement=(), cancellations=()):
    """Tables from (user, week number, status, action, detail), (user, week number, time) and (user, week number, step)."""
    at = lambda n: None if n is None else week(n)
    return (spark.createDataFrame([(i, u, at(w), s, None, None, a, d, LOADED) for i, (u, w, s, a, d) in enumerate(subs)], SUBS),
            spark.createDataFrame([(u, at(w), t, t, None, LOADED) for u, w, t in engagement], ENG),
            spark.createDataFrame([(i, u, at(w), s, None, LOADED) for i, (u, w, s) in enumerate(cancellations)], CAN))


def lifecycles_by_loop(subs, engagement, cancellations):
    out = []
    for user in sorted({u for u, w, *_ in subs if u is not None and w is not None}):
        own = [r for r in subs if r[0] == user and r[1] is not None]
        weeks = range(min(r[1] for r in own), max(r[1] for r in own) + 1)
        churned, won_back = ({r[1] for r in own if r[3] == action} for action in ("Churn", "Winback"))
        found, start = [], weeks[0]
        for w in weeks:
            if start is not None and w in churned and (w > start or not found):
                found.append((start, w))
                start = None
            elif start is None and w in won_back:
                start = w
        found += [(start, None)] if start is not None else []
        for n, (first, churn) in enumerate(found, 1):
            last = weeks[-1] if churn is None else churn
            kind = next((r[4] for r in own if r[1] == churn and r[3] == "Churn" and r[4]), None)
            steps = [s for u, w, s in cancellations if u == user and w is not None and first <= w <= last and s is not None]
            read = [t for u, w, t in engagement if u == user and w is not None and first <= w <= last and t is not None]
            out.append((user, n, week(first), None if churn is None else week(churn), kind, week(last), 7 * (last - first),
                        max(steps, default=None), sum(read) / len(read) if read else None))
    return out


def test_lifecycles_equal_a_loop_over_each_history(spark):
    rng = random.Random(8)
    actions = ["Churn", "Churn", "Winback", "Winback", "New", None]
    subs = [(user, rng.choice([*range(30), None]), "Active", rng.choice(actions), rng.choice(["Active Churn", "Passive Churn", None]))
            for user in [*range(60), None] for _ in range(rng.choice([1, 4, 40]))]
    engagement = [(rng.randrange(65), rng.choice([*range(32), None]), rng.choice([0.25, 3.0, None])) for _ in range(600)]
    cancellations = [(rng.randrange(65), rng.choice([*range(32), None]), rng.choice([1, 3, 5, None])) for _ in range(300)]
    got = timelines.subscription_lifecycles(*exports(spark, subs, engagement, cancellations))
    want = lifecycles_by_loop(subs, engagement, cancellations)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want
    assert max(r[1] for r in want) >= 4


def test_a_churn_and_a_winback_in_one_week(spark):
    # The first week ends the first lifecycle; the winback of that week is no later than it, the next week's is.
    subs = [(1, 0, None, "Winback", None), (1, 0, None, "Churn", "Active Churn"), (1, 1, None, "Churn", "Passive Churn"),
            (1, 1, None, "Winback", None), (1, 3, "Active", None, None)]
    got = timelines.subscription_lifecycles(*exports(spark, subs)).orderBy("lifecycle_no").collect()
    assert [(r["start_week"], r["churn_week"], r["churn_type"], r["duration_days"]) for r in got] == [
        (week(0), week(0), "Active Churn", 0), (week(1), None, None, 14)]


def histories(rng, first, last, n):
    subs = [(rng.randrange(12), rng.randrange(first, last), "Active", rng.choice([None, None, None, "Churn", "Renew"]),
             rng.choice(["Auto renew on", "Auto renew off", None])) for _ in range(n)]
    engagement = [(rng.randrange(12), rng.randrange(first, last), float(rng.randrange(20))) for _ in range(n)]
    return subs, engagement, [(rng.randrange(12), rng.randrange(first, last), rng.randrange(1, 6)) for _ in range(n // 4)]


def test_later_rows_change_no_feature(spark):
    rng, border = random.Random(2), 20
    before, after = histories(rng, 0, border, 400), histories(rng, border, 40, 400)
    more = [a + b for a, b in zip(before, after)]
    features = lambda tables: timelines.churn_training_panel(*exports(spark, *tables)).where(
        F.col("date_week") <= week(border - 1)).drop("churned_next_4w").collect()
    known, later = ({tuple(r) for r in features(t)} for t in (before, more))
    assert known == later and len(known) > 100


def test_labels_wait_until_their_weeks_are_over(spark):
    subs = [(1, n, "Active", None, None) for n in range(8)] + [(1, 7, None, "Churn", None), (2, 6, "Active", None, None)]
    got = {(r["user_id"], r["date_week"]): r["churned_next_4w"] for r in timelines.churn_training_panel(*exports(spark, subs)).collect()}
    assert [got[1, week(n)] for n in range(8)] == [False, False, False, True, True, True, True, None]
    assert got[2, week(6)] is None


def test_warnings_of_a_small_history(spark):
    subs = [(u, n, "Active", None, None) for u in (1, 2, 3) for n in range(40)]
    subs += [(1, 20, None, "Churn", None), (2, 5, None, "Renew", "Auto renew off"), (1, 19, None, "Renew", "Auto renew off"), (4, None, None, "New", None)]
    steps = [(1, 2, 3), (1, 10, 4), (1, 16, 3), (1, 16, 3), (1, 20, 5), (2, 30, 3), (3, 1, 2), (4, 0, 4), (9, 0, 5)]
    got = {r["signal"]: tuple(r)[1:] for r in timelines.churn_warning_backtest(*exports(spark, subs, (), steps)).collect()}
    # Of funnel_step_3, the first is too early, two are followed, one comes with the churn, and one is too recent to judge.
    assert got == {"funnel_step_3": (4, 2, 0.5, 1, 1.0, 70.0), "auto_renew_off": (2, 1, 0.5, 1, 1.0, 7.0), "engagement_drop": (0, 0, None, 0, 0.0, None)}


@pytest.mark.parametrize("table", [timelines.subscription_lifecycles, timelines.churn_training_panel])
def test_empty_exports(spark, table):
    assert table(*exports(spark, [])).count() == 0


def test_warnings_of_empty_exports(spark):
    got = timelines.churn_warning_backtest(*exports(spark, [])).collect()
    assert sorted(tuple(r) for r in got) == [(s, 0, 0, None, 0, None, None) for s in sorted(timelines.SIGNALS)]
