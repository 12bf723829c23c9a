"""Columns that later filters read instead of computing them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settled(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with the columns ``names`` handed on as one generated row.

    The optimiser moves a filter below plain projections by putting each
    column's expression into it, once for every mention.  With long expressions
    built on one another that multiplies the work; it stops at a generated row.
    """
    row = F.explode_outer(F.array(F.struct(*names))).alias("_settled")
    return (df.select(*[c for c in df.columns if c not in names], row)
            .select(*[F.col("_settled")[c].alias(c) if c in names else c for c in df.columns]))
