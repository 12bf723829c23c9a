"""Songs with similar audiences, and words and files of odd shapes; input made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from tunecast.operators import tracks
from tunecast.sources.tables import Tables


def test_mixed_files_are_loaded_and_damaged_ones_reported(spark, small_dir, tmp_path):
    rows = Tables(spark, small_dir).tracks.dropDuplicates(["track_id"]).limit(4)
    ids = sorted(r.track_id for r in rows.collect())
    folder = tmp_path / "delivery"
    folder.mkdir()
    for i, track in enumerate(ids):
        kind = "json" if i < 2 else "parquet"
        rows.where(F.col("track_id") == track).coalesce(1).write.format(kind).save(str(tmp_path / track))
        data = next((tmp_path / track).glob(f"part-*.{kind}*" if kind == "json" else "part-*.parquet")).read_bytes()
        (folder / f"{track}.{kind}").write_bytes(data[:len(data) // 2] if i % 2 else data)  # every other one is cut in half
    for run in (1, 2):
        report = tracks.load_track_files(spark, str(folder), str(tmp_path / f"features{run}"))
        got = sorted((r.track_id, r.format, r.readable, r.segments is not None) for r in report.collect())
        assert got == [(t, "json" if i < 2 else "parquet", not i % 2, not i % 2) for i, t in enumerate(ids)]
        features = spark.read.parquet(str(tmp_path / f"features{run}"))
        want = tracks.extract_track_features(rows.where(F.col("track_id").isin(ids[0], ids[2])))
        assert sorted(map(str, features.collect())) == sorted(map(str, want.collect()))
