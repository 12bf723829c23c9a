"""Per-track audio features from the nested analysis table.

A track row carries its whole analysis as arrays, so every feature is a
projection over that row: one narrow stage, no shuffle beyond dropping
repeated rows.  Slices of shared value lists (the layout of per-file
analysis formats) are regrouped with an explode and an equi-join on
positions, never by copying a shared list into every track's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tunecast.functions import arrays as ax
from tunecast.operators.numbering import number_rows
from tunecast.operators.prepare import SONG_IDS, distinct_songs
from tunecast.schemas import TRACKS
from tunecast.sources.tables import nan_to_null

SEGMENTS = 12


def distinct_tracks(tracks: DataFrame, columns: list[str]) -> DataFrame:
    """One row per track_id (rows equal in track_id are copies)."""
    return tracks.select(*columns).dropDuplicates(["track_id"])


def well_formed(tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable, rejected): a record is unreadable without a track_id or when
    a pitch or timbre segment does not hold exactly 12 values."""
    def rows_ok(c: str):
        return F.coalesce(F.forall(F.col(c), lambda r: F.size(r) == SEGMENTS), F.lit(True))
    ok = F.col("track_id").isNotNull() & rows_ok("segments_pitches") & rows_ok("segments_timbre")
    flagged = tracks.withColumn("_ok", ok)
    return flagged.where("_ok").drop("_ok"), flagged.where(~F.col("_ok")).drop("_ok")


def bucket_features(tracks: DataFrame, skip_boundaries: bool = False) -> DataFrame:
    """(track_id, timbre_means, pitch_means) per distinct track."""
    # Summarised in the scan's stage, so that only the means are shuffled.
    return tracks.select("track_id",
                         ax.bucket_means("segments_timbre", skip_boundaries=skip_boundaries)
                         .alias("timbre_means"),
                         ax.bucket_means("segments_pitches", skip_boundaries=skip_boundaries)
                         .alias("pitch_means")).dropDuplicates(["track_id"])


def extract_track_features(tracks: DataFrame, digits: int = 3) -> DataFrame:
    """Ids plus timbre1..12 and pitch1..12 bucket means rounded to ``digits``."""
    timbre = ax.bucket_means("segments_timbre")
    pitch = ax.bucket_means("segments_pitches")
    cols = [F.round(F.get(timbre, i), digits).alias(f"timbre{i + 1}") for i in range(SEGMENTS)]
    cols += [F.round(F.get(pitch, i), digits).alias(f"pitch{i + 1}") for i in range(SEGMENTS)]
    return tracks.select(*SONG_IDS, *cols).dropDuplicates(["track_id"])


FEATURE_COLUMNS = [f"timbre{i}" for i in range(1, 13)] + [f"pitch{i}" for i in range(1, 13)]


def attach_audio_features(songs: DataFrame, features: DataFrame) -> DataFrame:
    """Distinct songs left-joined to track features on the three ids."""
    base = distinct_songs(songs, SONG_IDS)
    return base.join(features, SONG_IDS, "left").select("track_id", *FEATURE_COLUMNS)


def array_means(tracks: DataFrame) -> DataFrame:
    return tracks.select("track_id", *_mean_columns()).dropDuplicates(["track_id"])


def _mean_columns() -> list:
    return [ax.array_mean(ax.flat("segments_pitches")).alias("mean_pitch"),
            ax.array_mean(ax.flat("segments_timbre")).alias("mean_timbre"),
            ax.array_mean("segments_loudness_max").alias("mean_loudness_max"),
            ax.array_mean("beats_start").alias("mean_beat_start"),
            ax.array_mean("tatums_start").alias("mean_tatum_start")]


def _extreme_columns() -> list:
    return [F.array_min("beats_start").alias("min_beat"),
            F.array_max("beats_start").alias("max_beat"),
            F.array_min(ax.flat("segments_pitches")).alias("min_pitch"),
            F.array_max(ax.flat("segments_pitches")).alias("max_pitch")]


def array_extremes(tracks: DataFrame) -> DataFrame:
    return tracks.select("track_id", *_extreme_columns()).dropDuplicates(["track_id"])


def leading_terms(tracks: DataFrame, k: int = 3) -> DataFrame:
    t = distinct_tracks(tracks, ["track_id", "artist_terms"])
    return t.select("track_id", ax.leading_terms("artist_terms", k).alias("top_terms"))


def term_scores(tracks: DataFrame, k: int = 3) -> DataFrame:
    t = distinct_tracks(tracks, ["track_id", "artist_terms_freq", "artist_terms_weight"])
    return t.select("track_id",
                    ax.term_scores("artist_terms_freq", "artist_terms_weight", k).alias("scores"))


def term_value(tracks: DataFrame, k: int = 3) -> DataFrame:
    t = distinct_tracks(tracks, ["track_id", "artist_terms_freq", "artist_terms_weight"])
    return t.select("track_id", ax.term_value("artist_terms_freq", "artist_terms_weight", k)
                    .alias("term_value"))


def artist_counts(tracks: DataFrame) -> DataFrame:
    t = distinct_tracks(tracks, ["track_id", "artist_mbtags_count", "similar_artists"])
    return t.select("track_id", ax.tag_count("artist_mbtags_count").alias("tag_count"),
                    F.size("similar_artists").alias("similar_count"))


def format_series(tracks: DataFrame) -> DataFrame:
    t = distinct_tracks(tracks, ["track_id", "beats_start", "tatums_start"])
    return t.select("track_id", ax.format_series("beats_start").alias("beats_text"),
                    ax.format_series("tatums_start").alias("tatums_text"))


def track_features(tracks: DataFrame, k: int = 3, digits: int = 3) -> DataFrame:
    """The wide per-track row: scalars, array means and extremes, leading
    terms, term scores and artist counts; doubles rounded outside arrays."""
    def r(c):
        return F.round(c, digits)
    cols = ["track_id", "song_id", "artist_id", r(F.col("duration")).alias("duration"),
            r(F.col("tempo")).alias("tempo"), r(F.col("loudness")).alias("loudness"),
            "key", "mode", "year"]
    names = ["mean_pitch", "mean_timbre", "mean_loudness_max", "mean_beat_start",
             "mean_tatum_start", "min_beat", "max_beat", "min_pitch", "max_pitch"]
    exprs = _mean_columns() + _extreme_columns()
    cols += [r(e).alias(n) for e, n in zip(exprs, names)]
    cols += [ax.leading_terms("artist_terms", k).alias("top_terms"),
             ax.term_scores("artist_terms_freq", "artist_terms_weight", k).alias("scores"),
             ax.tag_count("artist_mbtags_count").alias("tag_count"),
             F.size("similar_artists").alias("similar_count")]
    return tracks.select(*cols).dropDuplicates(["track_id"])


def regroup_by_offsets(index: DataFrame, shared: DataFrame, group: str = "g",
                       list_col: str = "values", width: int = 1,
                       out: str = "values") -> DataFrame:
    """Each track's slice of its group's shared value list.

    ``index`` holds (group, track_id, offset); ``shared`` holds (group,
    list_col).  A track owns the list from its offset (× ``width`` for a
    flattened matrix) up to the next track's offset in the group; the last
    track takes the rest.  The shared lists are exploded into (group, position,
    value) rows and each position is joined to the track that owns it, so a
    list is never copied into every track's row.
    """
    # The next track's offset comes from the next row in (group, offset)
    # order: a global numbering and an equi-join on the successor's number,
    # so no window has to hold a whole group.
    starts = index.select(group, "track_id", (F.col("offset") * width).alias("offset"))
    numbered = number_rows(starts, [F.col(group), F.col("offset"), F.col("track_id")], "_i")
    successor = numbered.select((F.col("_i") - 1).alias("_i"), F.col(group).alias("_ng"),
                                F.col("offset").alias("_no"))
    bounds = numbered.join(successor, "_i", "left").select(
        group, "track_id", "offset",
        F.when(F.col("_ng") == F.col(group), F.col("_no")).alias("_next"))
    values = shared.select(group, F.posexplode(list_col).alias("_pos", "_value"))
    sizes = shared.select(group, F.size(list_col).alias("_len"))
    owned = bounds.join(sizes, group).withColumn(
        "_end", F.coalesce(F.col("_next"), F.col("_len")))
    positions = owned.select(group, "track_id", F.explode(
        F.when(F.col("_end") > F.col("offset"),
               F.sequence(F.col("offset"), F.col("_end") - 1))
        .otherwise(F.array().cast("array<int>"))).alias("_pos"))
    joined = positions.join(values, [group, "_pos"])
    slices = joined.groupBy("track_id").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_value"))).alias("_s"))
    result = slices.select("track_id", F.transform("_s", lambda s: s["_value"]).alias(out))
    return index.select("track_id").join(result, "track_id", "left").select(
        "track_id", F.coalesce(out, F.array().cast("array<double>")).alias(out))


def scan_track_files(spark: SparkSession, root: str, file_format: str = "json",
                     glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read one-track-per-file analysis files below ``root`` recursively.

    Returns (tracks, rejects): readable records with the file they came from,
    and one row per unreadable file with its path.  A malformed file does not
    stop the scan.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if file_format == "json":
        schema = StructType([*TRACKS.fields, StructField("_corrupt_record", StringType())])
        df = (reader.schema(schema).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", "_corrupt_record").json(root)
              .withColumn("file_path", F.col("_metadata.file_path")))
        bad = F.col("_corrupt_record").isNotNull() | F.col("track_id").isNull()
        tracks = df.where(~bad).drop("_corrupt_record")
        rejects = df.where(bad).select("file_path").distinct()
        return tracks, rejects
    df = reader.option("ignoreCorruptFiles", "true").format(file_format).schema(TRACKS) \
        .load(root).withColumn("file_path", F.col("_metadata.file_path"))
    # A file that gave no record is unreadable or holds none.
    listing = spark.read.option("recursiveFileLookup", "true").format("binaryFile")
    if glob:
        listing = listing.option("pathGlobFilter", glob)
    files = listing.load(root).select(F.col("_metadata.file_path").alias("file_path"))
    return df, files.join(df.select("file_path").distinct(), "file_path", "left_anti")


def load_track_files(spark: SparkSession, root: str, features_path: str) -> DataFrame:
    """Load a delivery of JSON and Parquet files, one track each, below ``root``.

    Writes the audio features of all readable tracks to ``features_path`` and
    returns one row per file: track_id (the file's name), format, readable, and
    segments (the number read; NULL for an unreadable file).  A file counts as
    readable only with its whole record; others change nothing about the rest.
    """
    tracks, reports = [], []
    name = F.regexp_extract("file_path", r"([^/]+)\.[^./]+$", 1)
    for kind in ("json", "parquet"):
        read, unread = scan_track_files(spark, root, kind, f"*.{kind}")
        tracks.append(read.drop("file_path"))
        reports.append(read.select(name.alias("track_id"), F.lit(kind).alias("format"), F.lit(True).alias("readable"),
                                   F.coalesce(F.size("segments_start"), F.lit(0)).cast("long").alias("segments")))
        reports.append(unread.select(name, F.lit(kind), F.lit(False), F.lit(None).cast("long")))
    good, _ = well_formed(tracks[0].unionByName(tracks[1]))
    extract_track_features(nan_to_null(good)).write.mode("overwrite").parquet(features_path)
    report = reports[0]
    for other in reports[1:]:
        report = report.union(other)
    return report
