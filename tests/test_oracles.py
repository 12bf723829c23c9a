"""Each job with a SQL statement of its result returns exactly what DuckDB returns."""

from __future__ import annotations

import pytest

from compare import duck, rows_equal
from tunecast.plans import jobs
from tunecast.sql import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, mid_dir, name):
    df = getattr(jobs, name)(spark, mid_dir)
    got = [tuple(r) for r in df.collect()]
    con = duck(mid_dir)
    res = con.execute(ORACLES[name])
    cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert cols == df.columns
    ok, why = rows_equal(got, want)
    assert ok, why
