"""Text exports, track files, run metrics and the plans of the track jobs."""

from __future__ import annotations

import glob

import pytest

from tunecast.operators import prepare, tracks, training
from tunecast.schemas import CATALOG, TRACKS
from tunecast.sources import sinks
from tunecast.sources.tables import Tables


def test_small_numbers_are_written_with_six_decimals(spark, tmp_path):
    row = [0.0001964 if f.dataType.simpleString() == "double" else None for f in CATALOG.fields]
    out = sinks.export_catalog(spark.createDataFrame([tuple(row)], CATALOG), str(tmp_path / "c"))
    text = "".join(open(p).read() for p in glob.glob(f"{tmp_path}/c/part-*"))
    assert ";0.000196;" in text and "E-" not in text
    assert out.first()["mean_price"] == 0.000196


def test_single_file_is_a_choice(spark, tmp_path):
    df = spark.range(40).repartition(4)
    for single, n in ((False, 4), (True, 1)):
        sinks.write_delimited(df, str(tmp_path / str(n)), single_file=single)
        assert len(glob.glob(f"{tmp_path}/{n}/part-*")) == n


@pytest.mark.parametrize("kind", ["json", "parquet"])
def test_broken_track_files_are_reported_every_time(spark, small_dir, tmp_path, kind):
    one = Tables(spark, small_dir).tracks.limit(1)
    one.coalesce(1).write.format(kind).save(str(tmp_path / "good"))
    (tmp_path / f"broken.{kind}").write_text("{not a record")  # corrupted on purpose
    for _ in range(2):
        good, bad = tracks.scan_track_files(spark, str(tmp_path), kind, f"*.{kind}")
        assert good.count() == 1
        assert [r.file_path.rsplit("/", 1)[1] for r in bad.collect()] == [f"broken.{kind}"]
    assert len(TRACKS.fields) == 54


@pytest.mark.parametrize("job", [tracks.array_means, tracks.array_extremes, tracks.bucket_features,
                                 tracks.extract_track_features, tracks.track_features])
def test_no_audio_series_is_shuffled(spark, small_dir, job):
    plan = job(Tables(spark, small_dir).tracks)._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.rindex("Exchange")]
    assert "segments_" not in above and "beats_start" not in above


def test_top_likes_equal_the_start_of_the_ranking(spark):
    likes = spark.createDataFrame([("u", f"T{i % 7}") for i in range(40)], "user_id string, track_id string")
    full = prepare.rank_by_likes(likes).orderBy("rank").collect()
    assert prepare.rank_by_likes(likes, 3).orderBy("rank").collect() == full[:3]


def test_forest_learns_the_true_label(spark):
    rows = [tuple([float(i % 2)] * len(training.FEATURES) + [1e6 if i % 2 else 1.0]) for i in range(400)]
    columns = ", ".join(f"{c} double" for c in [*training.FEATURES, training.LABEL])
    df = spark.createDataFrame(rows, columns)
    model = training.fit_forest(df, num_trees=3, depth=2)
    assert training.predict(model, df).agg({"prediction": "max"}).first()[0] == pytest.approx(1e6)
