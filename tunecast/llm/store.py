"""Intermediate tables written to the cluster's shared folder.

A written table cuts the lineage: a lost executor costs a re-read, not a
recomputation, and two readers of the table do not run its plan twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunecast.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return the table there."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
