"""Checks of the raw tables against plain counting in Python."""

from __future__ import annotations

from collections import Counter

from tunecast.functions.features import CONFIDENCE_WEIGHTS
from tunecast.functions.text import normalize_text
from tunecast.plans import jobs
from tunecast.sources.tables import Tables


def test_faulty_rows_are_counted_and_set_aside(spark, small_dir, tmp_path):
    out = str(tmp_path / "faulty")
    got = {(r.source, r.problem): (r["rows"], r.faulty) for r in jobs.audit_sources(spark, small_dir, out).collect()}
    raw = {t: spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("songs", "downloads", "likes", "plays", "tracks")}
    songs = raw["songs"].withColumns({"a": normalize_text("artist_name"), "t": normalize_text("title")}).collect()
    names = {(s.a, s.t) for s in songs if s.a is not None and s.t is not None}
    ids = {"track_id": {s.track_id for s in songs}, "song_id": {s.song_id for s in songs}}
    sales = raw["downloads"].withColumns({"a": normalize_text("artist"), "t": normalize_text("title")}).collect()
    kinds = Counter((r.a, r.t) for r in {str(r): r for r in sales}.values())
    flags = [r[1:] for r in jobs.validity_flags(spark, small_dir).collect()]
    want = {
        ("songs", "repeated"): len(songs) - len({str(s) for s in songs}),
        ("songs", "invalid"): sum(not all(f) for f in flags),
        ("downloads", "repeated"): len(sales) - len({str(r) for r in sales}),
        ("downloads", "unmatched"): sum((r.a, r.t) not in names for r in sales),
        ("downloads", "ambiguous"): sum(kinds[r.a, r.t] > 1 for r in sales),
        ("downloads", "unweighted"): sum(r.confidence not in CONFIDENCE_WEIGHTS for r in sales),
    }
    for table, key in (("likes", "track_id"), ("plays", "song_id"), ("tracks", "track_id")):
        want[table, "unmatched"] = sum(r[0] not in ids[key] for r in raw[table].select(key).collect())
    assert got == {k: (raw[k[0]].count(), n) for k, n in want.items()}
    aside = spark.read.parquet(f"{out}/likes")
    assert aside.count() == want["likes", "unmatched"]
    assert aside.columns == [*Tables(spark, small_dir).likes.columns, "problem", "times"]
