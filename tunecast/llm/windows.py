"""Hashes of word windows as array columns, without exploding the words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _joined(a: str, shift: int) -> Column:
    """Hash of each element of array column ``a`` with the one ``shift`` later."""
    n = F.greatest(F.size(a) - shift, F.lit(0))
    return F.zip_with(F.slice(a, F.lit(1), n), F.slice(a, F.lit(1 + shift), n),
                      lambda x, y: F.xxhash64(x, y))


def with_window_hashes(df: DataFrame, hashes: str, width: int, out: str) -> DataFrame:
    """Add ``out``: one 64-bit hash per window of ``width`` elements of ``hashes``.

    Windows of 2, 4, 8 … elements are hashed from two of half the length, and
    any other width from two overlapping ones, so each element is touched
    log2(width) times.  Arrays shorter than ``width`` give an empty array.
    """
    reach, current, made = 1, hashes, []
    while reach * 2 <= width:
        made.append(f"_{out}_{reach * 2}")
        df = df.withColumn(made[-1], _joined(current, reach))
        reach, current = reach * 2, made[-1]
    last = _joined(current, width - reach) if width > reach else F.col(current)
    return df.withColumn(out, last).drop(*made)
