"""Properties and brute-force checks for the operators that have no DuckDB statement."""

from __future__ import annotations

import collections
import math
import os
import random
import unicodedata

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from churnwise.operators.quantiles import exact_quantiles
from churnwise.operators.sequences import adjacent_changes, stationary_distribution
from churnwise.plans import tables
from churnwise.functions.text import reason_form_text


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    # Heavy ties: a third of the values are 0.
    vals = [0.0] * 300 + [rng.choice([1.5, 2.25, 3.0]) for _ in range(200)] + [rng.random() * 100 for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double").repartition(5)
    got = exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.75, 0.99], names=["a", "b", "c", "d", "e"],
                          partitions=7).collect()[0]
    want = np.quantile(np.array(vals), [0.1, 0.25, 0.5, 0.75, 0.99])
    assert got.n == len(vals)
    assert np.allclose([got.a, got.b, got.c, got.d, got.e], want, rtol=0, atol=1e-9)


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([(None,)], "v double")
    r = exact_quantiles(df, "v", [0.5], names=["m"]).collect()[0]
    assert r.n == 0 and r.m is None


def test_adjacent_changes_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = []
    seq = 0
    for key, n in [(1, 4000), (2, 7), (3, 1), (4, 50)]:
        for _ in range(n):
            seq += 1
            rows.append((key, rng.choice([None, 1, 2, 3]), seq, rng.choice(["on", "off"])))
    df = spark.createDataFrame(rows, "k long, w int, s long, v string").withColumn("nw", F.col("w").isNull())
    got = {r.k: r.flips for r in adjacent_changes(df, "k", ["nw", "w", "s"], "v", partitions=16).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "w", "s", "v"])
    pdf["nw"] = pdf["w"].isna()
    pdf = pdf.sort_values(["k", "nw", "w", "s"], na_position="first")
    want = {k: int((g["v"] != g["v"].shift()).iloc[1:].sum()) for k, g in pdf.groupby("k")}
    assert got == want


def test_stationary_distribution():
    p = {"A": {"A": 0.9, "B": 0.1}, "B": {"A": 0.5, "B": 0.5}}
    pi = stationary_distribution(p)
    assert abs(pi["A"] - 5 / 6) < 1e-9 and abs(pi["B"] - 1 / 6) < 1e-9
    assert all(v is None for v in stationary_distribution({"A": {"A": 1.0}, "B": {"B": 1.0}}).values())


def test_steady_state_is_stationary(spark, sf001):
    shares = {r.status: r.share for r in tables.steady_state_status(spark, sf001).collect()}
    m = {}
    for r in tables.status_transition_matrix(spark, sf001).collect():
        m.setdefault(r.from_status, {})[r.to_status] = r.transitions
    states = sorted(shares)
    pm = np.array([[m[a].get(b, 0) / sum(m[a].values()) for b in states] for a in states])
    pi = np.array([shares[s] for s in states])
    assert abs(pi.sum() - 1) < 1e-9 and np.allclose(pi @ pm, pi, atol=1e-9)


def test_stratified_sample(spark, sf001):
    users = tables.user_level(spark, sf001).select("user_id", "is_churned").toPandas()
    a = tables.stratified_user_sample(spark, sf001).toPandas()
    b = tables.stratified_user_sample(spark, sf001).toPandas()
    assert sorted(a.user_id) == sorted(b.user_id)
    assert set(a.sample_weight) <= {20.0, 100.0}
    for churned, p in [(True, 0.05), (False, 0.01)]:
        n = int((users.is_churned == churned).sum())
        k = int((a.is_churned == churned).sum())
        assert abs(k - n * p) <= 4 * (n * p * (1 - p)) ** 0.5 + 1


def test_approximate_queries_within_tolerance(spark, sf001):
    exact = tables.engagement_tier_edges(spark, sf001).collect()[0]
    means = sorted(r[0] for r in tables.user_engagement(spark, sf001).where("engaged_time_avg is not null")
                   .select("engaged_time_avg").collect())
    approx = tables.approx_engagement_tier_edges(spark, sf001).collect()[0]
    n = exact.users
    assert approx.users == n
    for p, q in [(0.25, approx.q25), (0.5, approx.q50), (0.75, approx.q75)]:
        lo = sum(1 for m in means if m < q)
        hi = sum(1 for m in means if m <= q)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n

    weekly = {r.date_week: r for r in tables.approx_weekly_distinct_users(spark, sf001).collect()}
    ex = tables.user_week_panel(spark, sf001)
    base = os.path.join(sf001)
    met = spark.read.parquet(f"{base}/metrics.parquet").groupBy(F.col("user_g_a_week__date_week").alias("w")).agg(
        F.count_distinct("user_g_a__user_id").alias("n"))
    for r in met.collect():
        assert abs(weekly[r.w].approx_readers - r.n) <= 0.05 * r.n
    assert ex is not None


def test_top_reasons_are_the_most_mentioned(spark, sf001):
    top = tables.approx_top_reasons(spark, sf001).collect()
    counts = {r.cancel_reason: r.n_mentions for r in tables.cancel_reasons_clean(spark, sf001).collect()}
    assert len(top) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    names = {r.cancel_reason for r in top}
    assert all(c in names for c, n in counts.items() if n > twentieth)
    assert all(r.est_mentions == counts[r.cancel_reason] for r in top)
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_reason_variants_brute_force(spark, odd):
    can = pd.read_parquet(f"{odd}/cancel_funnel.parquet")
    can = can[can.cancel_reason.notna()].copy()
    can["form"] = can.cancel_reason.map(reason_form_text)
    can = can[can.form != ""]
    want = {f: (g.cancel_reason.nunique(), len(g), g.user_id.dropna().nunique()) for f, g in can.groupby("form")}
    got = {r.reason_form: (r.variants, r.mentions, r.users) for r in tables.reason_variants(spark, odd).collect()}
    assert got == want
    assert unicodedata.is_normalized("NFKC", next(iter(got)))


def _cell(v):
    if v is None:
        return ("null",)
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return ("v", v)


def test_duplicate_rows_brute_force(spark, odd):
    got = {r.table_name: (r.rows, r.duplicate_groups, r.extra_rows)
           for r in tables.duplicate_rows_report(spark, odd).collect()}
    for name in ("churners", "metrics", "cancel_funnel", "promo_codes"):
        table = pq.read_table(f"{odd}/{name}.parquet")
        keep = [c for c in table.column_names if c not in ("row_seq", "loaded_at")]
        sizes = collections.Counter(tuple(_cell(r[c]) for c in keep) for r in table.select(keep).to_pylist())
        dup = [n for n in sizes.values() if n >= 2]
        assert got[name] == (table.num_rows, len(dup), sum(n - 1 for n in dup)), name
