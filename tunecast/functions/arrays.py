"""Summaries of a track's audio-analysis arrays as Column expressions.

Everything is a higher-order function over the row's own arrays, so a track
is summarised where it is read, with no explode and no shuffle.  Empty arrays
are guarded explicitly: ``sequence(0, -1)`` is not empty in Spark, and ANSI
mode raises on bad indexes and division by zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = -1000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_sum(a: Column | str) -> Column:
    return F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x)


def array_mean(a: Column | str, empty: float | None = MISSING) -> Column:
    """Mean of the elements; ``empty`` for an empty array."""
    a = _col(a)
    mean = F.try_divide(array_sum(a), F.size(a).cast("double"))
    return F.coalesce(mean, F.lit(empty)) if empty is not None else mean


def flat(matrix: Column | str) -> Column:
    """A segments × 12 matrix flattened segment by segment."""
    return F.flatten(_col(matrix))


def bucket_means(matrix: Column | str, buckets: int = 12,
                 skip_boundaries: bool = False) -> Column:
    """Means of ``buckets`` consecutive chunks of the flattened matrix.

    With L flattened values, chunk j covers positions j·L/buckets up to
    (j + 1)·L/buckets − 1.  NULL when the matrix has no segments.  With
    ``skip_boundaries`` chunks after the first leave out their first value and
    the last chunk also its last, while every sum is still divided by the full
    chunk length.
    """
    values = flat(matrix)
    size = F.size(values)
    chunk = F.floor(size / buckets).cast("int")

    def mean_of(j: Column) -> Column:
        start = j * chunk + 1
        length = chunk
        if skip_boundaries:
            start = start + F.when(j > 0, 1).otherwise(0)
            length = chunk - F.when(j > 0, 1).otherwise(0) - F.when(j == buckets - 1, 1).otherwise(0)
        part = F.slice(values, start, F.greatest(length, F.lit(0)))
        return array_sum(part) / chunk

    means = F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)), mean_of)
    return F.when(chunk > 0, means)


def leading_terms(terms: Column | str, k: int = 3) -> Column:
    """First k terms in stored order, padded with '' to exactly k."""
    padded = F.concat(F.coalesce(_col(terms), F.array().cast("array<string>")),
                      F.array_repeat(F.lit(""), k))
    return F.slice(padded, 1, k)


def _products(freq: Column | str, weight: Column | str, k: int, pad: float | None) -> Column:
    f, w = _col(freq), _col(weight)
    m = F.least(F.size(f), F.size(w))
    pad_value = F.lit(pad) if pad is not None else F.lit(None).cast("double")
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda i: F.when(i < m, F.get(f, i) * F.get(w, i)).otherwise(pad_value))


def term_scores(freq: Column | str, weight: Column | str, k: int = 3) -> Column:
    """First k products frequency × weight, up to the shorter array, padded with −1000."""
    return _products(freq, weight, k, MISSING)


def term_value(freq: Column | str, weight: Column | str, k: int = 3) -> Column:
    """Sum of the unpadded products of ``term_scores``; 0 when there is none."""
    products = F.filter(_products(freq, weight, k, None), lambda x: x.isNotNull())
    return array_sum(products)


def tag_count(counts: Column | str) -> Column:
    """Sum of the artist's tag counts (0 for none)."""
    return F.aggregate(_col(counts), F.lit(0).cast("long"), lambda acc, x: acc + x)


def format_series(a: Column | str, digits: int = 3, sep: str = ";") -> Column:
    """Elements written with exactly ``digits`` decimals (half-up on the
    shortest decimal form, as Java's formatter does) and joined by ``sep``."""
    fmt = f"%.{digits}f"
    return F.array_join(F.transform(_col(a), lambda x: F.format_string(fmt, x)), sep)
