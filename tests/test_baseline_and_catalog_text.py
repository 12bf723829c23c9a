"""The least-squares baseline, catalog text and track features, against NumPy and plain Python."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pytest

from tunecast.operators import tracks, training
from tunecast.plans import jobs
from tunecast.schemas import CATALOG
from tunecast.sources import sinks
from tunecast.sources.tables import Tables


def test_baseline_solves_least_squares(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 3))
    y = x @ [2.0, -1.0, 0.5] + 3 + rng.normal(scale=0.3, size=400)
    rows = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, y double")
    _, _, table = training.linear_baseline(rows, ["a", "b", "c"], "y")
    full = np.column_stack([np.ones(400), x])
    want, residue, *_ = np.linalg.lstsq(full, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(full.T @ full)) * residue[0] / (400 - 4))
    assert [r["term"] for r in table] == ["intercept", "a", "b", "c"]
    assert np.allclose([r["coefficient"] for r in table], want)
    assert np.allclose([r["std_error"] for r in table], errors)
    assert np.allclose([r["t_value"] for r in table], want / errors)


def test_residual_quantiles_are_those_of_the_fitted_baseline(spark, mid_dir):
    got = {r.p: r for r in jobs.residual_quantiles(spark, mid_dir).collect()}
    rows = jobs._baseline_rows(spark, mid_dir).select(*jobs.BASELINE_FEATURES, "dow_conf").toPandas().to_numpy(float)
    x, y = np.column_stack([np.ones(len(rows)), rows[:, :-1]]), rows[:, -1]
    residuals = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert len(got) == 99
    for p, r in got.items():
        assert r.residual_quantile == pytest.approx(np.quantile(residuals, p), rel=1e-6, abs=1e-4)
        assert r.normal_quantile == pytest.approx(NormalDist().inv_cdf(p))


def test_catalog_text_reads_back(spark, tmp_path):
    kinds = {"string": "a name", "double": 1.25, "int": 3, "bigint": 3}
    full = tuple(kinds[f.dataType.simpleString()] for f in CATALOG.fields)
    empty = tuple("other" if f.dataType.simpleString() == "string" else None for f in CATALOG.fields)
    sinks.export_catalog(spark.createDataFrame([full, empty], CATALOG), str(tmp_path / "text"), str(tmp_path / "gzip"))
    for folder in ("text", "gzip"):
        assert {tuple(r) for r in sinks.read_catalog(spark, str(tmp_path / folder)).collect()} == {full, empty}
        zeros = tuple(0 if v is None else v for v in empty)
        assert {tuple(r) for r in sinks.read_catalog_zero_filled(spark, str(tmp_path / folder)).collect()} == {full, zeros}


def test_track_features_are_the_means_of_twelve_buckets(spark, small_dir):
    t = Tables(spark, small_dir)
    sources = {r.track_id: r for r in t.tracks.select("track_id", "segments_timbre", "segments_pitches").collect()}
    features = tracks.extract_track_features(t.tracks)
    rows = features.collect()
    assert len(rows) == len(sources)
    checked = 0
    for r in rows:
        for name, values in (("timbre", sources[r.track_id].segments_timbre), ("pitch", sources[r.track_id].segments_pitches)):
            if not values or any(v is None or len(v) != 12 or None in v for v in values):
                continue
            flat = [x for v in values for x in v]
            width = len(flat) // 12
            for k in range(12):
                want = np.mean(flat[k * width:(k + 1) * width])
                assert r[f"{name}{k + 1}"] == pytest.approx(want, abs=6e-4)
                checked += 1
    assert checked > 100


def test_audio_features_join_on_all_three_ids(spark, small_dir):
    features = tracks.extract_track_features(Tables(spark, small_dir).tracks)
    one, other = features.where("track_id IS NOT NULL AND song_id IS NOT NULL AND artist_id IS NOT NULL").take(2)
    ids = "track_id string, song_id string, artist_id string"
    songs = spark.createDataFrame([(one.track_id, one.song_id, one.artist_id)] * 2
                                  + [(other.track_id, other.song_id, "another artist")], ids)
    got = {r.track_id: r[1:] for r in tracks.attach_audio_features(songs, features).collect()}
    assert got == {one.track_id: tuple(one[c] for c in tracks.FEATURE_COLUMNS),
                   other.track_id: (None,) * len(tracks.FEATURE_COLUMNS)}
