"""Preparation joins: play and like totals, the sales join and the song catalog.

Aggregations run before the joins they feed (map-side partial aggregation
shrinks plays and likes to one row per id before any shuffle), and every join
is an equi-join so Spark can pick hash or sort-merge and let adaptive
execution split skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.functions import features as fx
from tunecast.functions.text import normalize_text, spread_null_key
from tunecast.operators.numbering import number_rows
from tunecast.operators.quantiles import column_median_values, fill_missing
from tunecast.schemas import CATALOG_COLUMNS, DOUBLE_FEATURES
from tunecast.sources.text import extract_mismatches

SONG_IDS = ["track_id", "song_id", "artist_id"]


# ----------------------------------------------------------------- popularity

def count_likes(likes: DataFrame) -> DataFrame:
    """Likes per track as ``jams``; a user liking twice counts twice."""
    return likes.groupBy("track_id").agg(F.count(F.lit(1)).alias("jams"))


def sum_plays(plays: DataFrame) -> DataFrame:
    """Total play count per song over all (user, song, count) rows."""
    return plays.groupBy("song_id").agg(F.sum("plays").cast("long").alias("plays"))


def remove_mismatches(plays: DataFrame, mismatch_log: DataFrame) -> DataFrame:
    """Play totals per song without the songs named in the mismatch log.

    The anti join is on song_id alone, whatever track the log pairs it with.
    """
    bad = extract_mismatches(mismatch_log).where(F.col("song_id").isNotNull()) \
        .select("song_id").distinct()
    return sum_plays(plays).join(bad, "song_id", "left_anti")


def distinct_songs(songs: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per track_id: rows equal in track_id are copies of each other.

    Projecting first keeps the shuffle to the columns the caller needs.
    """
    df = songs.select(*columns) if columns else songs
    return df.dropDuplicates(["track_id"])


def attach_popularity(songs: DataFrame, plays: DataFrame, likes: DataFrame,
                      mismatch_log: DataFrame) -> DataFrame:
    """Each distinct song with its play total and like count (NULL when absent)."""
    base = distinct_songs(songs, SONG_IDS)
    totals = remove_mismatches(plays, mismatch_log)
    jams = count_likes(likes)
    return (base.join(totals, "song_id", "left")
            .join(jams, "track_id", "left")
            .select(*SONG_IDS, "plays", "jams"))


def rank_by_likes(likes: DataFrame, k: int | None = None) -> DataFrame:
    """Tracks by like count, most liked first, ties by track_id; optional top k.

    The ranking is numbered by a range-partitioned sort, so no task ranks all rows.
    """
    jams = count_likes(likes)
    order = [F.col("jams").desc(), F.col("track_id").asc()]
    ranked = number_rows(jams, order, "rank", start=1)
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("track_id", "jams", F.col("rank").cast("int"))


# ---------------------------------------------------------------------- sales

def normalize_downloads(downloads: DataFrame) -> DataFrame:
    """Sales rows with artist and title normalised; other columns unchanged."""
    return downloads.select(normalize_text("artist").alias("artist"),
                            normalize_text("title").alias("title"),
                            "mean_price", "downloads", "confidence")


def song_name_subset(songs: DataFrame, normalise: bool = False) -> DataFrame:
    """Track, artist and song ids with artist name and title, in that order."""
    artist = normalize_text("artist_name") if normalise else F.col("artist_name")
    title = normalize_text("title") if normalise else F.col("title")
    return songs.select("track_id", "artist_id", artist.alias("artist_name"), "song_id",
                        title.alias("title"))


def confidence_cohort(downloads: DataFrame, levels: Iterable[str] = ("excellent",)) -> DataFrame:
    """Sales rows whose confidence equals one of ``levels`` exactly."""
    return downloads.where(F.col("confidence").isin(list(levels)))


def weighted_sales(downloads: DataFrame) -> DataFrame:
    """Sales rows with the training label ``dow_conf``."""
    return downloads.select("artist", "title", "downloads", "confidence",
                            fx.weighted_downloads("downloads", "confidence").alias("dow_conf"))


def attach_downloads(songs: DataFrame, downloads: DataFrame,
                     song_columns: Iterable[str] = SONG_IDS) -> DataFrame:
    """Left equi-join of distinct sales rows to distinct songs on normalised names.

    Duplicate name pairs fan out; a song without a match keeps one row with
    NULL sales fields.  NULL names match nothing, empty names match empty.
    """
    song_columns = list(song_columns)
    needed = list(dict.fromkeys(song_columns + ["artist_name", "title"]))
    left = distinct_songs(songs, needed).select(
        *song_columns, normalize_text("artist_name").alias("norm_artistname"),
        normalize_text("title").alias("norm_title"))
    left = left.select("*", spread_null_key("norm_artistname", "track_id").alias("_k_artist"),
                       spread_null_key("norm_title", "track_id").alias("_k_title"))
    right = downloads.distinct().select(
        normalize_text("artist").alias("_k_artist"), normalize_text("title").alias("_k_title"),
        "mean_price", "downloads", "confidence")
    return left.join(right, ["_k_artist", "_k_title"], "left").drop("_k_artist", "_k_title")


def unmatched_songs(songs: DataFrame, downloads: DataFrame) -> DataFrame:
    """Rows of the sales join whose downloads figure is missing."""
    joined = attach_downloads(songs, downloads)
    return joined.where(F.col("downloads").isNull()).select(
        "track_id", "norm_artistname", "norm_title")


def merge_song_tables(songs: DataFrame, plays: DataFrame, likes: DataFrame,
                      downloads: DataFrame, mismatch_log: DataFrame) -> DataFrame:
    """The sales view left-joined to the popularity view on the three song ids."""
    sales = attach_downloads(songs, downloads)
    pop = attach_popularity(songs, plays, likes, mismatch_log)
    return sales.join(pop, SONG_IDS, "left").select(
        *SONG_IDS, "norm_artistname", "norm_title", "mean_price", "downloads", "confidence",
        "plays", "jams")


# -------------------------------------------------------------------- catalog

CATALOG_SONG_COLUMNS = ["track_id", "song_id", "artist_name", "title", "song_hotttnesss",
                        "artist_hotttnesss", "artist_familiarity", "loudness",
                        "end_of_fade_in", "start_of_fade_out", "year"]


def catalog_rows(songs: DataFrame, plays: DataFrame, downloads: DataFrame,
                 mismatch_log: DataFrame, keep_song_columns: bool = False) -> DataFrame:
    """The joined, derived catalog before numbering and imputation.

    One row per distinct song and each distinct sales row with the same
    normalised names (a song without one keeps a row with NULL sales).
    ``_order_*`` columns give a total order for numbering.
    """
    sales = downloads.distinct().select(
        normalize_text("artist").alias("_dl_artist"), normalize_text("title").alias("_dl_title"),
        F.col("artist").alias("_order_artist"), F.col("title").alias("_order_title"),
        "mean_price", "downloads", "confidence")
    base = distinct_songs(songs, CATALOG_SONG_COLUMNS).select(
        "*", normalize_text("artist_name").alias("norm_artistname"),
        normalize_text("title").alias("norm_title"))
    base = base.select("*",
                       spread_null_key("norm_artistname", "track_id").alias("_dl_artist"),
                       spread_null_key("norm_title", "track_id").alias("_dl_title"))
    totals = remove_mismatches(plays, mismatch_log).withColumnRenamed("plays", "_plays_total")
    joined = base.join(totals, "song_id", "left").join(sales, ["_dl_artist", "_dl_title"], "left")
    cols = [
        "norm_title", "norm_artistname", "mean_price",
        fx.clean_hotness("song_hotttnesss").alias("norm_song_hotness"),
        "artist_hotttnesss", "artist_familiarity",
        fx.square("loudness").alias("loudness"),
        fx.weighted_downloads("downloads", "confidence").alias("dow_conf"),
        fx.played_flag("_plays_total", "song_hotttnesss").alias("bin_plays"),
        "track_id", "_order_artist", "_order_title",
        F.col("downloads").alias("_order_downloads"), F.col("confidence").alias("_order_confidence"),
    ]
    if keep_song_columns:
        cols += [fx.fill_year("year").alias("norm_year"),
                 fx.duration_band("end_of_fade_in", "start_of_fade_out").alias("norm_duration")]
    return joined.select(*cols)


CATALOG_ORDER = ["track_id", "_order_artist", "_order_title", "mean_price", "_order_downloads",
                 "_order_confidence"]


def number_catalog(rows: DataFrame) -> DataFrame:
    """Give every catalog row a unique ``catalog_id`` in a repeatable total order
    (track id, then the sales row), with no single-task window."""
    order = [F.col(c).asc_nulls_first() for c in CATALOG_ORDER]
    numbered = number_rows(rows, order, "catalog_id")
    return numbered.drop(*[c for c in CATALOG_ORDER if c.startswith("_order_")])


def impute_catalog(numbered: DataFrame, columns: Iterable[str] = DOUBLE_FEATURES) -> DataFrame:
    """Fill each NULL among the double features with the column's exact median."""
    columns = list(columns)
    fills = column_median_values(numbered, columns)
    return fill_missing(numbered, fills)


def catalog_columns(df: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    return df.select("catalog_id", *CATALOG_COLUMNS, *extra)


def build_catalog(songs: DataFrame, plays: DataFrame, downloads: DataFrame,
                  mismatch_log: DataFrame) -> DataFrame:
    """The full catalog plan: join, derive, number, impute (lazy but for the
    median step, which runs one small job for the five medians)."""
    numbered = number_catalog(catalog_rows(songs, plays, downloads, mismatch_log))
    return catalog_columns(impute_catalog(numbered))
