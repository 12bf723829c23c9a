"""Declared schemas of every source table and of the song catalog.

Nothing is inferred: each reader passes one of these, so a drifted file fails
loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SONG_FIELDS: list[tuple[str, T.DataType]] = [
    ("track_id", S), ("audio_md5", S), ("end_of_fade_in", D), ("start_of_fade_out", D),
    ("analysis_sample_rate", D), ("duration", D), ("loudness", D), ("tempo", D), ("key", I),
    ("key_confidence", D), ("mode", I), ("mode_confidence", D), ("time_signature", I),
    ("time_signature_confidence", D), ("danceability", D), ("energy", D), ("artist_id", S),
    ("artist_name", S), ("artist_location", S), ("artist_familiarity", D),
    ("artist_hotttnesss", D), ("genre", S), ("release", S), ("song_id", S), ("title", S),
    ("song_hotttnesss", D), ("year", I),
]
SONGS = _struct(SONG_FIELDS)

AD, AS, AI = T.ArrayType(D), T.ArrayType(S), T.ArrayType(I)
TRACK_FIELDS: list[tuple[str, T.DataType]] = [
    ("track_id", S), ("song_id", S), ("artist_id", S), ("artist_mbid", S), ("artist_name", S),
    ("artist_location", S), ("release", S), ("title", S), ("artist_familiarity", D),
    ("artist_hotttnesss", D), ("artist_latitude", D), ("artist_longitude", D),
    ("song_hotttnesss", D), ("artist_playmeid", I), ("artist_7digitalid", I),
    ("release_7digitalid", I), ("track_7digitalid", I), ("similar_artists", AS),
    ("artist_terms", AS), ("artist_terms_freq", AD), ("artist_terms_weight", AD),
    ("audio_md5", S), ("analysis_sample_rate", D), ("danceability", D), ("duration", D),
    ("end_of_fade_in", D), ("energy", D), ("key_confidence", D), ("loudness", D),
    ("mode_confidence", D), ("start_of_fade_out", D), ("tempo", D),
    ("time_signature_confidence", D), ("key", I), ("mode", I), ("time_signature", I),
    ("segments_start", AD), ("segments_confidence", AD), ("segments_loudness_max", AD),
    ("segments_loudness_max_time", AD), ("segments_loudness_start", AD),
    ("segments_pitches", T.ArrayType(AD)), ("segments_timbre", T.ArrayType(AD)),
    ("sections_start", AD), ("sections_confidence", AD), ("beats_start", AD),
    ("beats_confidence", AD), ("bars_start", AD), ("bars_confidence", AD),
    ("tatums_start", AD), ("tatums_confidence", AD), ("year", I), ("artist_mbtags", AS),
    ("artist_mbtags_count", AI),
]
TRACKS = _struct(TRACK_FIELDS)

DOWNLOADS = _struct([("artist", S), ("title", S), ("mean_price", D), ("downloads", L),
                     ("confidence", S)])
LIKES = _struct([("user_id", S), ("track_id", S)])
PLAYS = _struct([("user_id", S), ("song_id", S), ("plays", L)])
TEXT_LINES = _struct([("value", S)])
REQUESTS = _struct([("request_id", L), ("line", S), ("received_at", T.TimestampType())])

REQUEST_BATCHES = _struct([("batch_id", L), ("arrived_at", T.TimestampType()), *(
    (f.name, f.dataType) for f in REQUESTS.fields)])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "songs": SONGS, "tracks": TRACKS, "downloads": DOWNLOADS, "likes": LIKES,
    "plays": PLAYS, "mismatch_log": TEXT_LINES, "song_dump": TEXT_LINES,
    "requests": REQUESTS, "request_batches": REQUEST_BATCHES,
}

# The nine catalog columns in their exported order; the six model features in
# the order the forest sees them.
CATALOG_COLUMNS = ["norm_title", "norm_artistname", "mean_price", "norm_song_hotness",
                   "artist_hotttnesss", "artist_familiarity", "loudness", "dow_conf",
                   "bin_plays"]
CATALOG = _struct([("norm_title", S), ("norm_artistname", S), ("mean_price", D),
                   ("norm_song_hotness", D), ("artist_hotttnesss", D),
                   ("artist_familiarity", D), ("loudness", D), ("dow_conf", D),
                   ("bin_plays", I)])
FEATURES = ["mean_price", "norm_song_hotness", "artist_hotttnesss", "bin_plays",
            "artist_familiarity", "loudness"]
DOUBLE_FEATURES = ["mean_price", "norm_song_hotness", "artist_hotttnesss",
                   "artist_familiarity", "loudness"]
LABEL = "dow_conf"

PLAY_TOTALS = _struct([("song_id", S), ("plays", L)])
