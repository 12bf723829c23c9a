"""Typed scans of the raw Parquet tables.

Every table is read with its declared schema, and NaN in a top-level double
column becomes NULL on reading, so that later comparisons (``NaN > 0`` is true
in Spark) and aggregates treat it as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunecast.schemas import TABLE_SCHEMAS


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every top-level double or float column."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema; NaN becomes NULL."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))
    return nan_to_null(df)


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, d).songs``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
