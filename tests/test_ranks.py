"""Global ranks, running totals and exact quantiles against brute force.

Rows include ties, nulls and a group with a single value. They are few, but are dealt to several
ranges like those of large groups.
"""

import math
import random

import pandas as pd
import pytest

from sportframe.operators import ranks


def _rows():
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b"):
        for _ in range(400):
            v = rnd.choice([None, rnd.randint(0, 40) / 4.0, rnd.random() * 10])
            rows.append((g, v))
    rows += [("c", 2.5), ("c", 2.5), ("d", None)]
    return rows


def _quantile(values, q):
    xs = sorted(values)
    h = (len(xs) - 1) * q
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (xs[hi] - xs[lo]) * (h - lo)


def test_exact_quantiles_match_linear_interpolation(spark):
    df = spark.createDataFrame(_rows(), "g string, v double")
    qs = [0.0, 0.1, 0.5, 0.9, 1.0]
    got = {(r.g, round(r.q, 6)): r.value for r in ranks.exact_quantiles(df, ["g"], "v", qs).collect()}
    pdf = pd.DataFrame(_rows(), columns=["g", "v"]).dropna()
    want = {(g, q): _quantile(list(s), q) for g, s in pdf.groupby("g")["v"] for q in qs}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9), k


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_cumulative_sums(spark, descending):
    pdf = pd.DataFrame(_rows(), columns=["g", "v"]).dropna().groupby(["g", "v"]).size().rename("c").reset_index()
    df = spark.createDataFrame(pdf)
    running = ranks.running_totals(df, ["g"], "v", ["c"], descending=descending)
    got = {(r.g, r.v): (r.cum_c, r.prev_c) for r in running.collect()}
    want = {}
    for g, part in pdf.groupby("g"):
        part = part.sort_values("v", ascending=not descending)
        total = 0
        for v, c in zip(part["v"], part["c"]):
            want[(g, v)] = (total + c, total)
            total += c
    assert got == want


def test_two_million_distinct_values(spark):
    n = 2_000_000
    df = spark.range(n).selectExpr("id % 2 = 3 as g", "pmod(id * 7919, 2000000) / 4 as v")
    got = {r.q: r.value for r in ranks.exact_quantiles(df, ["g"], "v", [0.0, 0.25, 1.0]).collect()}
    assert got == {0.0: 0.0, 0.25: pytest.approx((n - 1) * 0.25 / 4), 1.0: (n - 1) / 4}


def test_global_rank_is_dense_over_buckets(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    from pyspark.sql import functions as F

    out = ranks.global_rank(df, ranks.hash_bucket(F.xxhash64("v"), 3), [F.col("v"), F.col("id")])
    got = sorted(r["rank"] for r in out.collect())
    assert got == list(range(1, 501))
