"""Track-array summaries, offset regrouping and error metrics."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunecast.functions import arrays as ax
from tunecast.operators import tracks
from tunecast.operators.training import regression_metrics, select_model
from tunecast.plans import jobs


def test_empty_arrays(spark):
    df = spark.createDataFrame([([],)], "a array<double>")
    r = df.select(ax.array_mean("a").alias("m"), F.array_min("a").alias("lo"),
                  F.array_max("a").alias("hi")).first()
    assert (r.m, r.lo, r.hi) == (-1000.0, None, None)


def test_bucket_means_both_modes(spark):
    matrix = [[float(v) for v in range(i * 12 + 1, i * 12 + 13)] for i in range(2)]
    df = spark.createDataFrame([(matrix,), ([],)], "m array<array<double>>")
    plain = [r[0] for r in df.select(ax.bucket_means("m")).collect()]
    skip = [r[0] for r in df.select(ax.bucket_means("m", skip_boundaries=True)).collect()]
    assert plain[0] == [1.5 + 2 * j for j in range(12)] and plain[1] is None
    assert skip[0] == [1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0, 0.0]


def test_terms_scores_and_counts(spark):
    df = spark.createDataFrame([(["a"], [1.0, 0.5], [0.5, 0.5, 1.0], [2, 3], ["x", "y"])],
                               "t array<string>, f array<double>, w array<double>, "
                               "c array<int>, s array<string>")
    r = df.select(ax.leading_terms("t").alias("lt"), ax.term_scores("f", "w").alias("ts"),
                  ax.term_value("f", "w").alias("tv"), ax.tag_count("c").alias("tc")).first()
    assert r.lt == ["a", "", ""] and r.ts == [0.5, 0.25, -1000.0]
    assert r.tv == 0.75 and r.tc == 5


def test_format_series_rounds_half_up(spark):
    df = spark.createDataFrame([([1.2345, 2.0, 0.0005],), ([],)], "a array<double>")
    assert [r[0] for r in df.select(ax.format_series("a")).collect()] == ["1.235;2.000;0.001", ""]


def test_regroup_by_offsets(spark):
    index = spark.createDataFrame([("g", "t1", 0), ("g", "t2", 2), ("g", "t3", 2), ("h", "t4", 0)],
                                  "g string, track_id string, offset int")
    shared = spark.createDataFrame([("g", [1.0, 2.0, 3.0]), ("h", [])], "g string, values array<double>")
    got = {r.track_id: r.values for r in tracks.regroup_by_offsets(index, shared).collect()}
    assert got == {"t1": [1.0, 2.0], "t2": [], "t3": [3.0], "t4": []}


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.5), (3.0, 3.5), (4.0, 3.5)], "label double, prediction double")
    m = regression_metrics(df)
    assert abs(m["mse"] - 0.25) < 1e-12 and abs(m["explained_variance"] - 1.0) < 1e-12
    assert abs(m["variance_ratio"] - 0.75) < 1e-12 and abs(m["r2"] - 0.8) < 1e-12


def test_select_model_rule(spark):
    runs = spark.createDataFrame(
        [(100, 20, 493.9, 400 * 2 ** 20), (110, 13, 510.3, 45 * 2 ** 20), (150, 13, 510.3, 49 * 2 ** 20),
         (300, 10, 550.7, 22 * 2 ** 20)], "num_trees int, depth int, test_rmse double, model_bytes bigint")
    best = select_model(runs).collect()
    assert [(r.num_trees, r.depth) for r in best] == [(110, 13)]
    assert select_model(runs, 1).count() == 0


def test_both_models_are_graded_in_one_pass(spark, monkeypatch):
    paired = spark.range(1, 4).selectExpr("id AS request_id", "cast(id AS int) AS predicted_downloads", "id * 2.0D AS truth")
    monkeypatch.setattr(jobs, "pair_with_truth", lambda *_: paired)
    graded = jobs.mse_by_model(spark, "")
    assert {tuple(r) for r in graded.collect()} == {("forest", 3, 4), ("zero", 3, 18)}
    assert graded._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
