"""Writers, and the readers that take their output back.

Delimited text is ';'-separated with a header per file and no quoting (the
catalog's normalised names hold no ASCII punctuation).  Parquet is the working
format; the text export exists for exchange, gzip-compressed for lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunecast.schemas import CATALOG, CATALOG_COLUMNS

NO_QUOTE = ""


def write_delimited(df: DataFrame, path: str, sep: str = ";", single_file: bool = False,
                    compression: str | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as ``sep``-separated text with a header line in every file.

    NULL and the empty string are written as empty fields.  ``single_file``
    funnels the rows through one task and should be kept for small outputs.
    """
    out = df.repartition(1) if single_file else df
    writer = (out.write.mode(mode).option("sep", sep).option("header", True)
              .option("quote", NO_QUOTE).option("escapeQuotes", False)
              .option("nullValue", "").option("emptyValue", ""))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                   header: bool = True) -> DataFrame:
    """Typed scan of delimited text with a declared schema; quoting off."""
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("quote", NO_QUOTE).option("mode", "PERMISSIVE").csv(path))


def export_rows(catalog: DataFrame, digits: int = 6) -> DataFrame:
    """The nine catalog columns in export order, doubles rounded half-up."""
    cols = []
    for field in CATALOG.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            c = F.round(c, digits)
        cols.append(c.alias(field.name))
    return catalog.select(*cols)


def export_catalog(catalog: DataFrame, path: str, compressed_path: str | None = None,
                   digits: int = 6) -> DataFrame:
    """Write the catalog as unquoted ';'-separated text (and a gzip copy)."""
    rows = export_rows(catalog, digits)
    text = rows.select(*[
        F.col(f.name).try_cast(f"decimal(38,{digits})").alias(f.name)
        if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in rows.schema.fields])
    write_delimited(text, path)
    if compressed_path:
        write_delimited(text, compressed_path, compression="gzip")
    return rows


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The typed nine-column catalog from its text export; empty fields are NULL."""
    return read_delimited(spark, path, CATALOG)


def read_catalog_zero_filled(spark: SparkSession, path: str) -> DataFrame:
    """The catalog export for lookup: every missing or unparsable number is 0."""
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in CATALOG.fields])
    raw = read_delimited(spark, path, as_text)
    cols = []
    for field in CATALOG.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
            continue
        kind = field.dataType.simpleString()
        parsed = F.trim(c).try_cast(kind)
        if isinstance(field.dataType, T.DoubleType):
            parsed = F.when(~F.isnan(parsed), parsed)
            zero = F.lit(0.0)
        else:
            zero = F.lit(0)
        cols.append(F.coalesce(parsed, zero).cast(kind).alias(field.name))
    return raw.select(*cols)


def catalog_text_columns() -> list[str]:
    return list(CATALOG_COLUMNS)
