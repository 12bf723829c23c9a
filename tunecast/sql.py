"""SQL statements (DuckDB dialect) of the results of jobs that SQL can state.

Each statement lives in a ``.sql`` file beside the operator module that
computes the same result, named for the job; the tests run it over the same
tables registered as views and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name → SQL text, for every ``.sql`` file in the package."""
    out = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
