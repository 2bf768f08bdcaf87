"""Exact distinct users of any range of weeks, from a small stored table.

A user who is active in several weeks of a range counts once: at the last of those weeks, the one whose next active week
lies beyond the range. So it is enough to keep, per week, how many users were active then and when they came back next.
That table grows with the number of weeks, not of users, and answers every range without the exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.funnel import funnel_rows
from churnwise.operators.lifecycle import first_state_flags

KINDS = ("readers", "subscribers", "funnel_users")


def weekly_returns(subs: DataFrame, engagement: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per kind of activity and week: the next week in which its users were active again (null: none) and their number.

    Readers have page views, subscribers an Active status after deduplication, funnel users a funnel step. Rows without a
    user or a week count for nobody. Weeks that occur in any export but have no activity at all get one row without a kind.
    """
    active = (engagement.where(F.col("pageviews") > 0), first_state_flags(subs, {"Active": "active"}).where("active"),
              funnel_rows(cancellations))
    seen = None
    for kind, rows in zip(KINDS, active):
        part = rows.select(F.lit(kind).alias("kind"), "user_id", "date_week")
        seen = part if seen is None else seen.unionByName(part)
    seen = seen.where("user_id is not null and date_week is not null").distinct()
    following = F.lead("date_week").over(Window.partitionBy("kind", "user_id").orderBy("date_week"))
    returns = seen.withColumn("next_week", following).groupBy("kind", "date_week", "next_week").agg(F.count("*").alias("users"))
    weeks = subs.select("date_week").unionByName(engagement.select("date_week")).unionByName(cancellations.select("date_week"))
    weeks = weeks.where("date_week is not null").distinct()
    return returns.unionByName(weeks.withColumn("users", F.lit(0).cast("long")), allowMissingColumns=True)


def _per_kind(users: Column) -> list[Column]:
    return [F.coalesce(F.sum(F.when(F.col("kind") == kind, users)), F.lit(0)).cast("long").alias(kind) for kind in KINDS]


def users_between(returns: DataFrame, after, last) -> DataFrame:
    """One row: distinct users of each kind in the weeks later than `after` and at most `last` (dates)."""
    inside = (F.col("date_week") > F.lit(after)) & (F.col("date_week") <= F.lit(last))
    beyond = F.col("next_week").isNull() | (F.col("next_week") > F.lit(last))
    return returns.where(inside & beyond).agg(*_per_kind(F.col("users")))


def rolling_users(returns: DataFrame, lengths: tuple[int, ...] = (1, 4, 13, 52)) -> DataFrame:
    """Distinct users of each kind over the last `lengths` weeks, for every week of `returns`.

    A user active in a week counts in the periods that end from then until the next active week, or until the period
    has moved past: one comes in, one goes out, and a running sum gives the number at every week.
    """
    periods = returns.withColumn("weeks", F.explode(F.lit(list(lengths)).cast("array<int>")))
    leaves = F.least("next_week", F.date_add("date_week", 7 * F.col("weeks")))
    change = F.explode(F.array(F.struct(F.col("date_week").alias("at"), F.col("users").alias("change"), F.lit(True).alias("observed")),
                               F.struct(leaves.alias("at"), (-F.col("users")).alias("change"), F.lit(False).alias("observed"))))
    moves = periods.select("kind", "weeks", change.alias("m")).groupBy("weeks", F.col("m.at").alias("date_week")).agg(
        *_per_kind(F.col("m.change")), F.max("m.observed").alias("observed"))
    upto = Window.partitionBy("weeks").orderBy("date_week").rowsBetween(Window.unboundedPreceding, 0)
    return moves.select("date_week", "weeks", *[F.sum(kind).over(upto).alias(kind) for kind in KINDS], "observed").where(
        "observed").drop("observed")
