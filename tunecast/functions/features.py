"""Feature rules of the song catalog, each a Column expression.

Inputs are expected with NaN already turned into NULL (see
``tunecast.sources.tables.nan_to_null``); the rules still guard against NaN so
they can be used on raw columns too.  A rule whose input is missing keeps the
result missing unless its definition says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label weight per seller confidence level, matched exactly (case and spaces
# matter); any other text weighs 0.
CONFIDENCE_WEIGHTS = {"poor": 0.1, "average": 0.5, "good": 0.75, "very good": 0.9,
                      "excellent": 1.0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def clean_hotness(hotness: Column | str, low: float = 0.1, high: float = 1.0) -> Column:
    """Hotness strictly inside (low, high) is kept, any other value becomes 0."""
    h = _col(hotness)
    return (F.when(~present(h), F.lit(None).cast("double"))
            .when((h > low) & (h < high), h)
            .otherwise(F.lit(0.0)))


def played_flag(plays_total: Column | str, raw_hotness: Column | str) -> Column:
    """1 when the song was played and carries a raw hotness value, else 0."""
    p, h = _col(plays_total), _col(raw_hotness)
    return F.when(F.coalesce(p > 0, F.lit(False)) & present(h), 1).otherwise(0)


def duration_band(fade_in_end: Column | str, fade_out_start: Column | str) -> Column:
    """Audible length d: [60, 180) gives 1, [180, 480) gives 2, anything else 0."""
    d = _col(fade_out_start) - _col(fade_in_end)
    return (F.when(~present(d), F.lit(None).cast("int"))
            .when((d >= 60) & (d < 180), 1)
            .when((d >= 180) & (d < 480), 2)
            .otherwise(0))


def fill_year(year: Column | str) -> Column:
    """A missing release year becomes 0."""
    return F.coalesce(_col(year), F.lit(0))


def confidence_weight(confidence: Column | str,
                      weights: dict[str, float] | None = None) -> Column:
    """Weight of a confidence level; 0 for unlisted text, NULL for NULL."""
    weights = weights or CONFIDENCE_WEIGHTS
    conf = _col(confidence)
    expr = F.when(conf.isNull(), F.lit(None).cast("double"))
    for level, weight in weights.items():
        expr = expr.when(conf == level, F.lit(float(weight)))
    return expr.otherwise(F.lit(0.0))


def weighted_downloads(downloads: Column | str, confidence: Column | str,
                       weights: dict[str, float] | None = None) -> Column:
    """The training label: downloads times the confidence weight."""
    return _col(downloads).cast("double") * confidence_weight(confidence, weights)


def square(c: Column | str) -> Column:
    """c², NULL for a missing value."""
    c = _col(c)
    return F.when(present(c), c * c)


def duration_plausible(duration: Column | str, low: float = 60.0, high: float = 450.0) -> Column:
    """1 when low <= duration <= high, else 0; NULL when missing."""
    d = _col(duration)
    return F.when(present(d), F.when(d.between(low, high), 1).otherwise(0))


def liked_flag(jams: Column | str) -> Column:
    """1 when the like count is present and positive, else 0."""
    return F.when(F.coalesce(_col(jams) > 0, F.lit(False)), 1).otherwise(0)


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def validity_flags(loudness: Column | str = "loudness", duration: Column | str = "duration",
                   tempo: Column | str = "tempo",
                   familiarity: Column | str = "artist_familiarity",
                   artist_hotness: Column | str = "artist_hotttnesss",
                   key: Column | str = "key", title: Column | str = "title") -> list[Column]:
    """Seven checks; a missing input makes its flag false, never NULL."""
    loud = _col(loudness)

    def positive(c: Column | str) -> Column:
        c = _col(c)
        return _flag(present(c) & (c > 0))

    return [
        _flag(present(loud) & (loud != 0) & (loud > -1000000)).alias("valid_loudness"),
        positive(duration).alias("valid_duration"),
        positive(tempo).alias("valid_tempo"),
        positive(familiarity).alias("valid_familiarity"),
        positive(artist_hotness).alias("valid_artist_hotness"),
        _flag(_col(key) >= 0).alias("valid_key"),
        _flag(F.length(_col(title)) > 0).alias("valid_title"),
    ]
