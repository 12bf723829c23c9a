"""Requested songs that the catalog lacks; the requests of the first test are made up for it."""

from __future__ import annotations

from datetime import datetime
from tunecast.plans import jobs
from tunecast.sources.tables import Tables
from tunecast.sources.text import parse_requests


def day(n: int) -> datetime:
    return datetime(2024, 5, n)


def test_gaps_are_the_requests_that_the_cascade_leaves_open(spark, small_dir):
    kinds = {r.request_id: r.match_kind for r in jobs.resolve_requests(spark, small_dir).collect()}
    want: dict[tuple, list] = {}
    for r in parse_requests(Tables(spark, small_dir).requests).collect():
        if r.title is not None and kinds[r.request_id] in ("artist_median", "none"):
            want.setdefault((r.artist, r.title, kinds[r.request_id]), []).append(r.received_at)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.catalog_gaps(spark, small_dir).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}
