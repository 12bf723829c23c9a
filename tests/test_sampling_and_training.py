"""Laws of the seeded samples and the forest jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunecast.operators import training
from tunecast.plans import artifacts, jobs


def test_split_depends_only_on_id_and_seed(spark, mid_dir):
    cat = artifacts.catalog_table(spark, mid_dir)
    a = {tuple(r) for r in training.train_test_split(cat, seed=5).collect()}
    b = {tuple(r) for r in training.train_test_split(cat.repartition(4), seed=5).collect()}
    c = {tuple(r) for r in training.train_test_split(cat, seed=6).collect()}
    assert a == b and a != c
    share = sum(1 for _, t in a if t) / len(a)
    assert 0.08 <= share <= 0.12


def test_stratified_sample_counts(spark, mid_dir):
    sample = jobs.stratified_sample(spark, mid_dir, n=30)
    counts = {(r.confidence, r.band): r["count"] for r in
              sample.groupBy("confidence", "band").count().collect()}
    assert counts and all(c <= 30 for c in counts.values())
    assert sample.where(~F.col("confidence").isin("average", "good", "very good", "excellent")) \
        .count() == 0


def test_training_rows_are_spread_by_their_number_of_trees(spark):
    rows = spark.range(1000).coalesce(1)
    few, many = (training.spread_rows(rows, n, part_bytes=1_000_000) for n in (10, 500))
    assert few.rdd.getNumPartitions() == 1
    assert many.rdd.getNumPartitions() == 5
    assert many.count() == 1000


def test_small_forest_beats_the_mean_and_reloads(spark, mid_dir, tmp_path):
    cat = artifacts.catalog_table(spark, mid_dir)
    train, test = training.split_parts(cat)
    model = training.fit_forest(train, num_trees=10, depth=5)
    m = training.regression_metrics(training.predict(model, test), "dow_conf", "prediction")
    ybar = train.agg(F.avg("dow_conf")).first()[0]
    base = training.regression_metrics(test.withColumn("p", F.lit(ybar)), "dow_conf", "p")
    assert m["rmse"] < base["rmse"]
    path = str(tmp_path / "forest")
    model.write().overwrite().save(path)
    again = training.load_model(path)
    a = training.score_rows(model, cat).collect()
    b = training.score_rows(again, cat).collect()
    assert sorted(a) == sorted(b)
