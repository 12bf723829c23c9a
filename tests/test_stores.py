"""What outlives a session: artefacts, models with their history, deliveries of songs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunecast.plans import artifacts, deliveries, jobs
from tunecast.plans.notes import read_notes, write_note
from tunecast.schemas import CATALOG_COLUMNS, FEATURES, LABEL, SONG_FIELDS
from tunecast.sources.tables import Tables
from tunecast.sources.text import SONG_HEADER


def test_a_note_is_written_once(spark, tmp_path):
    folder = f"file://{tmp_path}/notes"
    assert read_notes(spark, folder) == {}
    assert write_note(spark, folder, "b", {"x": 1}) and write_note(spark, folder, "a", "é")
    assert not write_note(spark, folder, "b", {"x": 2})
    assert list(read_notes(spark, folder).items()) == [("a", "é"), ("b", {"x": 1})]


def test_a_later_session_finds_stored_artefacts(spark, small_dir, monkeypatch):
    before = (artifacts.catalog_path(spark, small_dir), artifacts.forest(spark, small_dir, 5, 3))
    artifacts.match_index(spark, small_dir)
    monkeypatch.setattr(artifacts, "_MEMO", {})  # as in a new process

    def build(*args, **kwargs):
        raise AssertionError("built again")

    for name in ("write_catalog", "fit_and_save", "artist_medians"):
        monkeypatch.setattr(artifacts, name, build)
    monkeypatch.setattr(artifacts.MatchIndex, "build", build)
    later = spark.newSession()
    assert (artifacts.catalog_path(later, small_dir), artifacts.forest(later, small_dir, 5, 3)) == before
    assert artifacts.match_index(later, small_dir).vocab.count() > 0


def test_loading_a_delivery_again_adds_nothing(spark, small_dir, tmp_path):
    known = Tables(spark, small_dir).songs.first().track_id
    names = [n for n, _ in SONG_FIELDS]

    def line(track: str, title: str) -> str:  # made up for the test
        return ";".join({"track_id": track, "title": title, "artist_name": "Ana Vox"}.get(n, "") for n in names)

    lines = [SONG_HEADER, "", line("TRNEW1", "One"), line("TRNEW1", "One"), line(known, "Other"), "cut;off", "cut;off"]
    store = str(tmp_path / "store")
    tables = []
    for some in (lines, lines[::-1]):
        added = deliveries.load_delivery(spark, spark.createDataFrame([(x,) for x in some], "value string"), store)
        assert added == (some is lines)
        table = spark.read.parquet(deliveries.write_extended_catalog(spark, small_dir, store))
        tables.append(sorted(map(str, table.collect())))
    assert tables[0] == tables[1]
    assert table.columns == ["catalog_id", "track_id", "is_new", *CATALOG_COLUMNS]
    assert [r.track_id for r in table.where("is_new").collect()] == ["TRNEW1"]
    assert table.where(~F.col("is_new")).count() == jobs.build_catalog(spark, small_dir).count()
    assert [r.value for r in deliveries.delivered(spark, store, "set_aside").collect()] == ["cut;off"] * 2


def test_ids_are_dense_when_a_song_lacks_a_title(spark, small_dir, monkeypatch):
    songs = Tables(spark, small_dir).songs.limit(20)
    untitled = songs.limit(1).withColumns({"track_id": F.lit("TR0"), "artist_name": F.lit("aaa"), "title": F.lit(None).cast("string")})
    monkeypatch.setattr(Tables, "__getattr__", lambda self, name: songs.unionByName(untitled))
    rows = jobs.encode_names(spark, small_dir).collect()
    for column in ("artist_id", "title_id"):
        found = {r[column] for r in rows}
        assert found == set(range(len(found)))


def test_linear_baseline_solves_the_normal_equations(spark):
    from tunecast.operators.training import linear_baseline
    rng = np.random.default_rng(2)
    x = rng.random((200, 2))
    y = x @ [3.0, -2.0] + 5 + rng.normal(0, 0.1, 200)
    rows = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], ["a", "b", "y"])
    design = np.column_stack([np.ones(200), x])
    want = np.linalg.solve(design.T @ design, design.T @ y)
    spread = np.sqrt(((y - design @ want) ** 2).sum() / 197 * np.diag(np.linalg.inv(design.T @ design)))
    table = linear_baseline(rows, ["a", "b"], "y")[2]
    assert [r["term"] for r in table] == ["intercept", "a", "b"]
    assert [r["coefficient"] for r in table] == pytest.approx(want)
    assert [r["std_error"] for r in table] == pytest.approx(spread)
    dependent = linear_baseline(rows.withColumn("c", 2 * F.col("a")), ["a", "c"], "y")[2]
    assert [r["std_error"] for r in dependent] == [None] * 3


def test_error_curve_of_one_forest(spark, tmp_path):
    from tunecast.operators.training import error_by_tree_count, load_model, split_parts
    rng = random.Random(3)
    rows = (spark.createDataFrame([(i, rng.random(), rng.random()) for i in range(1500)], ["catalog_id", "a", "b"])
            .withColumn(LABEL, F.col("a") * 1000 + F.col("b") * F.col("b")))
    curve = error_by_tree_count(rows, ["a", "b"], str(tmp_path / "forest"), (1, 3, 6))
    assembler, forest = load_model(str(tmp_path / "forest")).stages
    test = assembler.transform(split_parts(rows)[1]).collect()
    trees = [[tree.predict(r.features) for r in test] for tree in forest.trees]
    for row in curve:
        means = np.mean(trees[:row["num_trees"]], axis=0)
        assert row["test_mse"] == pytest.approx(np.mean((means - [r[LABEL] for r in test]) ** 2))
