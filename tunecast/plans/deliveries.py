"""Bringing text deliveries of further songs into the song catalog.

A delivery is known by its content, whatever the order of its lines, so loading it
again adds nothing.  Readable lines become songs; the others are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.operators import prepare
from tunecast.plans.notes import read_notes, write_note
from tunecast.schemas import CATALOG_COLUMNS, SONG_FIELDS, SONGS
from tunecast.sources.tables import Tables
from tunecast.sources.text import SONG_HEADER, read_song_export


def unreadable_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that are neither empty, nor a header, nor a song, as often as they come."""
    line = F.col(value)
    return lines.where((line != "") & (line != SONG_HEADER)
                       & (F.size(F.split(line, ";", -1)) != len(SONG_FIELDS)))


def _digest(lines: DataFrame, value: str) -> str:
    """Name of a delivery: number of lines and two order-free sums of their hashes."""
    row = lines.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(value)).alias("x"),
                    F.sum(F.xxhash64(value, F.lit(1)).cast("decimal(38,0)")).alias("s")).first()
    return f"{row['n']}-{row['x'] or 0}-{row['s'] or 0}"


def load_delivery(spark: SparkSession, lines: DataFrame, store_dir: str, value: str = "value") -> bool:
    """Add a delivery's songs and unreadable lines to the store; False if it has them."""
    name = _digest(lines, value)
    if name in read_notes(spark, f"{store_dir}/deliveries"):
        return False
    read_song_export(lines, value).distinct().write.mode("overwrite").parquet(f"{store_dir}/songs/{name}")
    (unreadable_lines(lines, value).select(F.col(value).alias("value"))
     .write.mode("overwrite").parquet(f"{store_dir}/set_aside/{name}"))
    write_note(spark, f"{store_dir}/deliveries", name, {"songs": f"{store_dir}/songs/{name}",
                                                        "set_aside": f"{store_dir}/set_aside/{name}"})
    return True


def delivered(spark: SparkSession, store_dir: str, kind: str) -> DataFrame:
    """The ``songs`` or the lines ``set_aside`` of all complete deliveries."""
    schema = SONGS if kind == "songs" else "value string"
    paths = [d[kind] for d in read_notes(spark, f"{store_dir}/deliveries").values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_extended_catalog(spark: SparkSession, tables_dir: str, store_dir: str) -> str:
    """Build and write the catalog of all songs, delivered ones included.

    A delivered track that the songs table has is left out; sales, plays and
    medians attach to all songs alike.  Returns the path of the table.
    """
    t = Tables(spark, tables_dir)
    new = delivered(spark, store_dir, "songs").join(t.songs.select("track_id").distinct(), "track_id", "left_anti")
    songs = t.songs.unionByName(new)
    # One folder per set of deliveries: a catalog in use is never written over.
    path = f"{store_dir}/catalog/{len(read_notes(spark, f'{store_dir}/deliveries')):06d}"
    numbered = prepare.number_catalog(prepare.catalog_rows(songs, t.plays, t.downloads, t.mismatch_log))
    numbered.write.mode("overwrite").parquet(f"{path}/numbered")
    final = prepare.impute_catalog(spark.read.parquet(f"{path}/numbered"))
    added = new.select("track_id", F.lit(True).alias("is_new")).distinct()
    (final.join(added, "track_id", "left")
     .select("catalog_id", "track_id", F.coalesce("is_new", F.lit(False)).alias("is_new"), *CATALOG_COLUMNS)
     .write.mode("overwrite").parquet(f"{path}/rows"))
    return f"{path}/rows"
