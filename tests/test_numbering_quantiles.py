"""Distributed numbering and exact quantiles agree with plain Python."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tunecast.operators.numbering import number_rows
from tunecast.operators.quantiles import approx_medians, column_quantiles, lower_medians, medians, quantiles


def test_numbering_is_dense_ordered_and_layout_free(spark):
    random.seed(3)
    rows = [(random.choice("abcde"), random.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, i int")
    order = [F.col("k"), F.col("v"), F.col("i")]
    want = [r[2] for r in sorted(rows)]
    for layout in (df.repartition(1), df.repartition(7, "v")):
        got = number_rows(layout, order, "n").orderBy("n").collect()
        assert [r["n"] for r in got] == list(range(500))
        assert [r["i"] for r in got] == want


def test_group_medians_with_a_hot_group(spark):
    random.seed(5)
    rows = [("hot", float(random.randint(0, 1000))) for _ in range(600)]
    rows += [(f"g{i % 40}", float(random.gauss(0, 10))) for i in range(1200)]
    rows += [("g1", None), ("only_null", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    lower = {r["g"]: r["m"] for r in lower_medians(df, ["g"], "v", "m").collect()}
    assert set(lower) == set(groups)
    for g, vals in groups.items():
        s = sorted(vals)
        assert lower[g] == s[(len(s) + 1) // 2 - 1]
    med = {r["g"]: r["m"] for r in medians(df, ["g"], "v", "m").collect()}
    for g, vals in groups.items():
        assert abs(med[g] - float(np.median(vals))) < 1e-9


def test_interpolated_quantiles_match_numpy(spark):
    vals = [float(x) for x in np.random.default_rng(1).normal(size=333)]
    df = spark.createDataFrame([("all", v) for v in vals], "g string, v double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {r["p"]: r["quantile"] for r in quantiles(df, ["g"], "v", probs).collect()}
    for p in probs:
        assert abs(got[p] - float(np.quantile(vals, p))) < 1e-9


def test_median_examples(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0)], "g string, v double")
    assert lower_medians(df, ["g"], "v").first()["v"] == 2.0
    assert medians(df, ["g"], "v").first()["v"] == 2.5


def test_column_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    nan = float("nan")
    columns = {"normal": rng.normal(size=9000).tolist(), "few_values": rng.integers(0, 3, 9000).astype(float).tolist(),
               "two": [1.0, 4.0] + [None] * 8998, "one": [7.0] + [nan] * 8999, "none": [None] * 9000}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    probs = [0.0, 0.25, 0.5, 0.999, 1.0]
    got = {(r.column_name, r.p): (r["quantile"], r.n) for r in column_quantiles(df, list(columns), probs).collect()}
    present = {c: [v for v in values if v is not None and v == v] for c, values in columns.items()}
    assert set(got) == {(c, p) for c in columns if c != "none" for p in probs}
    for (c, p), (value, n) in got.items():
        assert n == len(present[c]) and abs(value - np.quantile(present[c], p)) < 1e-9
    assert column_quantiles(df.limit(0), list(columns), probs).count() == 0


def test_approximate_medians_stay_within_a_tenth_of_the_ranks(spark):
    values = np.random.default_rng(6).permutation(20_000).astype(float).tolist()
    df = spark.createDataFrame([("hot" if v % 3 else "cold", v) for v in values], "g string, v double")
    for r in approx_medians(df, ["g"], ["v"]).collect():
        group = [v for v in values if ("hot" if v % 3 else "cold") == r.g]
        assert 0.4 <= np.mean([v <= r.v for v in group]) <= 0.6
