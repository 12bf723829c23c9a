"""Parsers for the text-shaped inputs: song exports, the mismatch log, requests.

All parsing is column work on a DataFrame of lines (``value``), so it runs in
whole-stage code generation on the executors; no line passes through Python.
Quotes are never special: names contain apostrophes and stray double quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunecast.functions.text import EDGE_CONTROL, normalize_text
from tunecast.schemas import SONG_FIELDS

# A decimal number as Java's Double.parseDouble reads it: optional white space
# around, a sign, digits with an optional point and exponent, an optional
# float/double suffix, or the words NaN and Infinity.  Lower-case "nan" fails.
JAVA_DECIMAL = (r"^[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)"
                r"([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*$")
# A plain decimal with no special words, for strict typed scans.
PLAIN_DECIMAL = r"^[\x00-\x20]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$"
# An integer as Integer.parseInt reads it: no spaces, no decimal point.
JAVA_INT = r"^[+-]?[0-9]+$"

SONG_HEADER = ";".join(name for name, _ in SONG_FIELDS)


def _fields(line: Column, sep: str = ";") -> Column:
    """All fields of a line, trailing empty ones included."""
    return F.split(line, sep, -1)


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def parse_double(text: Column, pattern: str = JAVA_DECIMAL) -> Column:
    """The number when ``text`` matches ``pattern``, else NULL."""
    cleaned = F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]*[fFdD]?[\x00-\x20]*$", "")
    return F.when(text.rlike(pattern), cleaned.try_cast("double"))


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(JAVA_INT), text.try_cast("int"))


# Sentinels of the lenient reader for numbers that fail to parse.
LENIENT_FIELDS: list[tuple[str, int, str, float | int | None]] = [
    ("track_id", 0, "raw", None), ("duration", 5, "double", -1000.0),
    ("loudness", 6, "double", -1000000.0), ("tempo", 7, "double", -1.0),
    ("key", 8, "int", -1), ("key_confidence", 9, "double", -1000.0),
    ("artist_id", 16, "text", None), ("artist_name", 17, "text", None),
    ("artist_familiarity", 19, "double", -1000.0), ("artist_hotttnesss", 20, "double", -1000.0),
    ("release", 22, "text", None), ("song_id", 23, "text", None), ("title", 24, "text", None),
    ("song_hotttnesss", 25, "double", -1000.0),
]


def read_songs_lenient(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lenient scan of a raw ';'-separated song export.

    Skips empty lines, header lines (starting with ``track_id``) and lines with
    fewer than 26 fields; picks fourteen fields by position; trims text fields
    but the track id; a number that does not parse takes its sentinel.
    Repeated lines stay repeated.
    """
    line = F.col(value)
    parts = _fields(line)
    kept = lines.where((F.length(line) > 0) & ~line.startswith("track_id")) \
        .select(parts.alias("_f")).where(F.size("_f") >= 26)
    f = F.col("_f")
    cols = []
    for name, pos, kind, sentinel in LENIENT_FIELDS:
        raw = _field(f, pos)
        if kind == "raw":
            c = raw
        elif kind == "text":
            c = F.regexp_replace(raw, EDGE_CONTROL, "")
        elif kind == "int":
            c = F.coalesce(parse_int(raw), F.lit(sentinel))
        else:
            c = F.coalesce(parse_double(raw), F.lit(float(sentinel)))
        cols.append(c.alias(name))
    return kept.select(*cols)


def parse_delimited_lines(lines: DataFrame, fields: list[tuple[str, T.DataType]],
                          value: str = "value", sep: str = ";",
                          header: str | None = None) -> DataFrame:
    """Strict typed scan of delimited lines with a declared schema.

    Keeps lines with exactly ``len(fields)`` fields that are not the header;
    text stays as written, and a number that is empty, unparsable or NaN
    becomes NULL ('1.0' is not an int).
    """
    line = F.col(value)
    parts = _fields(line, sep)
    kept = lines.select(line.alias("_line"), parts.alias("_f")).where(
        F.size("_f") == len(fields))
    if header is not None:
        kept = kept.where(F.col("_line") != header)
    f = F.col("_f")
    cols = []
    for i, (name, kind) in enumerate(fields):
        raw = _field(f, i)
        if isinstance(kind, T.StringType):
            c = raw
        elif isinstance(kind, (T.IntegerType, T.LongType)):
            c = F.when(raw.rlike(JAVA_INT), raw.try_cast(kind.simpleString()))
        else:
            c = parse_double(raw, PLAIN_DECIMAL)
        cols.append(c.cast(kind).alias(name))
    return kept.select(*cols)


def read_song_export(lines: DataFrame, value: str = "value") -> DataFrame:
    """Strict 27-column scan of a raw song export (the songs table's schema)."""
    return parse_delimited_lines(lines, SONG_FIELDS, value, ";", SONG_HEADER)


def extract_mismatches(log: DataFrame, value: str = "value") -> DataFrame:
    """(song_id, track_id) pairs from log lines holding ``<…>``.

    The text between the first '<' and the last '>' loses its angle brackets
    and is split on white space; the first token is the song id, the second the
    track id (NULL when absent).  Other lines are dropped; repeats stay.
    """
    line = F.col(value)
    inner = F.regexp_extract(line, r"(?s)<(.*)>", 1)
    words = F.filter(F.split(F.regexp_replace(inner, "[<>]", ""), r"\s+"),
                     lambda t: t != F.lit(""))
    return (log.where(line.rlike(r"(?s)<.*>"))
            .select(words.alias("_w"))
            .select(F.get("_w", 0).alias("song_id"), F.get("_w", 1).alias("track_id")))


def parse_request_line(line: Column | str) -> tuple[Column, Column]:
    """(artist, title) of an ``artist;title[;…]`` line, both normalised.

    The artist is '' for an empty line; the title is NULL when the line has no
    non-empty second field.  Fields after the second are ignored.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = _fields(F.coalesce(line, F.lit("")))
    first = F.coalesce(_field(parts, 0), F.lit(""))
    second = _field(parts, 1)
    title = F.when(second.isNotNull() & (second != ""), normalize_text(second))
    return normalize_text(first), title


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: (request_id, artist, title, received_at).

    A redelivered request is an identical row, so keeping one row per id is
    a partial aggregation on the id, never a gather.
    """
    artist, title = parse_request_line("line")
    return (requests.dropDuplicates(["request_id"])
            .select("request_id", artist.alias("artist"), title.alias("title"),
                    "received_at"))
