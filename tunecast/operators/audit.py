"""Checks of the raw tables against each other, before a catalog is built.

Each check takes tables and returns the faulty rows with ``problem`` and
``times``, the number of equal rows that the row stands for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.functions import features as fx
from tunecast.functions.text import normalize_text

# Every check, so that those without a faulty row are reported as well.
CHECKS = {"songs": ["repeated", "invalid"], "downloads": ["repeated", "unmatched", "ambiguous", "unweighted"],
          "likes": ["unmatched"], "plays": ["unmatched"], "tracks": ["unmatched"]}


def _counted(rows: DataFrame) -> DataFrame:
    """Distinct rows with their number; missing values and NaN equal themselves."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("times"))


def _with_problems(counted: DataFrame, **problems) -> DataFrame:
    """One row for each problem (name → condition) of a row; all repeats but one are 'repeated'."""
    found = [F.when(F.col("times") > 1, F.struct(F.lit("repeated").alias("problem"), (F.col("times") - 1).alias("times")))]
    found += [F.when(hit, F.struct(F.lit(name).alias("problem"), F.col("times"))) for name, hit in problems.items()]
    return (counted.withColumn("_found", F.explode(F.array_compact(F.array(*found))))
            .drop("times").select("*", "_found.*").drop("_found"))


def faulty_songs(songs: DataFrame) -> DataFrame:
    """Repeated songs, and those that fail a validity check."""
    valid = reduce(lambda a, b: a & b, fx.validity_flags())
    return _with_problems(_counted(songs), invalid=~valid)


def faulty_downloads(downloads: DataFrame, songs: DataFrame) -> DataFrame:
    """Repeated sales rows, those without a song or a known confidence level, and
    those that share their names with a different row."""
    names = songs.select(normalize_text("artist_name").alias("_artist"), normalize_text("title").alias("_title"),
                         F.lit(True).alias("_sung")).distinct()
    counted = (_counted(downloads).withColumn("_artist", normalize_text("artist"))
               .withColumn("_title", normalize_text("title")))
    shared = (counted.where("_artist IS NOT NULL AND _title IS NOT NULL").groupBy("_artist", "_title")
              .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    marked = counted.join(names, ["_artist", "_title"], "left").join(shared, ["_artist", "_title"], "left")
    known = F.coalesce(F.col("confidence").isin(list(fx.CONFIDENCE_WEIGHTS)), F.lit(False))
    return (_with_problems(marked, unmatched=F.col("_sung").isNull(), ambiguous=F.col("_n").isNotNull(), unweighted=~known)
            .select(*downloads.columns, "problem", "times"))


def without_song(rows: DataFrame, songs: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` no song has."""
    return (rows.join(songs.select(key).distinct(), key, "left_anti")
            .select(*rows.columns, F.lit("unmatched").alias("problem"), F.lit(1).cast("long").alias("times")))
