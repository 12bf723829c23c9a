"""Name vocabularies: dense ids, overlaps and differences between sources.

Ids are dense from 0 in code-point order of the normalised name within each
kind.  They come from ``number_rows`` (range partitioning plus per-partition
offsets), so no window gathers a whole vocabulary into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.functions.text import normalize_text
from tunecast.operators.numbering import number_rows
from tunecast.operators.prepare import distinct_songs

KINDS = {"artist": ("artist_name", "artist"), "title": ("title", "title")}


def song_names(songs: DataFrame) -> DataFrame:
    """Distinct (kind, name) of the songs' normalised artist names and titles."""
    parts = [songs.select(F.lit(kind).alias("kind"), normalize_text(col).alias("name"))
             for kind, (col, _) in KINDS.items()]
    return parts[0].unionByName(parts[1]).where(F.col("name").isNotNull()).distinct()


def sales_names(downloads: DataFrame) -> DataFrame:
    """Distinct (kind, name) of the sales rows' normalised artists and titles."""
    parts = [downloads.select(F.lit(kind).alias("kind"), normalize_text(col).alias("name"))
             for kind, (_, col) in KINDS.items()]
    return parts[0].unionByName(parts[1]).where(F.col("name").isNotNull()).distinct()


def build_vocabulary(names: DataFrame) -> DataFrame:
    """(kind, name, id): ids 0, 1, 2 … within each kind in code-point order."""
    numbered = number_rows(names, [F.col("kind"), F.col("name")], "_idx")
    starts = numbered.groupBy("kind").agg(F.min("_idx").alias("_start"))
    # One row per kind: a size that does not grow with the data.
    return numbered.join(F.broadcast(starts), "kind").select(
        "kind", "name", (F.col("_idx") - F.col("_start")).alias("id"))


def encode_names(songs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(track_id, artist, artist_id, title, title_id) per distinct song with
    both names present."""
    rows = distinct_songs(songs, ["track_id", "artist_name", "title"]).select(
        "track_id", normalize_text("artist_name").alias("artist"),
        normalize_text("title").alias("title")).where(
        F.col("artist").isNotNull() & F.col("title").isNotNull())
    artists = vocabulary.where(F.col("kind") == "artist").select(
        F.col("name").alias("artist"), F.col("id").alias("artist_id"))
    titles = vocabulary.where(F.col("kind") == "title").select(
        F.col("name").alias("title"), F.col("id").alias("title_id"))
    return rows.join(artists, "artist").join(titles, "title").select(
        "track_id", "artist", "artist_id", "title", "title_id")


def name_overlap(songs: DataFrame, downloads: DataFrame) -> DataFrame:
    """Per field: distinct names in songs, in downloads and in both."""
    s = song_names(songs).withColumn("_s", F.lit(1))
    d = sales_names(downloads).withColumn("_d", F.lit(1))
    both = s.join(d, ["kind", "name"], "full")
    return both.groupBy(F.col("kind").alias("field")).agg(
        F.count("_s").alias("in_songs"), F.count("_d").alias("in_downloads"),
        F.count_if(F.col("_s").isNotNull() & F.col("_d").isNotNull()).alias("in_both"))


def name_difference(songs: DataFrame, downloads: DataFrame) -> DataFrame:
    """Names in songs and not in downloads, per field, sorted by field then name."""
    diff = song_names(songs).join(sales_names(downloads), ["kind", "name"], "left_anti")
    return diff.select(F.col("kind").alias("field"), "name").orderBy("field", "name")
