"""A row key for documents whose own id may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY = "_doc_key"


def doc_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """64-bit key of (id, text): rows that repeat both share a key and are
    treated alike; rows that repeat only the id stay apart."""
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")), F.col(text_col).isNull())
