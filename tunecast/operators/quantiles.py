"""Exact quantiles and medians, per group or overall, without gathering a group.

Spark's ``percentile`` and ``median`` aggregates keep every distinct value of a
group in one buffer, so a hot key (one artist with a third of all rows) ends up
in one task.  These functions instead number the non-missing values in
(group, value) order with ``number_rows`` — a range-partitioned sort that splits
any large group over many tasks — and then pick the needed order statistics by
an equi-join on the unique global row number.

Quantiles of whole columns need no sort of all rows (``column_quantiles``): sketches
bound the value range that holds each wanted rank, one more pass counts the values
below the range, and only the values inside it are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.operators.numbering import number_rows

_IDX, _START, _N, _RANK, _P = "_q_idx", "_q_start", "_q_n", "_q_rank", "_q_p"


def _numbered(df: DataFrame, groups: Sequence[str], value: str) -> tuple[DataFrame, DataFrame]:
    vals = df.select(*groups, F.col(value).cast("double").alias(value)).where(
        F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    # A random last key splits runs of equal values (a hot group whose column
    # holds few distinct values) over several range partitions; which of two
    # equal values comes first does not change any order statistic.
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(value).asc(),
                                                           F.rand(17).asc()]
    numbered = number_rows(vals, order, _IDX)
    stats = numbered.groupBy(*groups).agg(F.min(_IDX).alias(_START), F.count(F.lit(1)).alias(_N))
    return numbered, stats


def _pick(numbered: DataFrame, targets: DataFrame, groups: Sequence[str], value: str,
          rank_col: str) -> DataFrame:
    """Join each target rank to its value; the global row number is unique."""
    picked = targets.withColumn(_IDX, F.col(_START) + F.col(rank_col))
    return picked.join(numbered.select(_IDX, F.col(value).alias(f"{rank_col}_value")), _IDX) \
        .drop(_IDX)


def lower_medians(df: DataFrame, groups: Sequence[str], value: str,
                  out: str | None = None) -> DataFrame:
    """Per group, the ⌈n/2⌉-th smallest present value (duplicates count).

    One row per group that has at least one present value.
    """
    out = out or value
    numbered, stats = _numbered(df, groups, value)
    targets = stats.withColumn(_RANK, (F.ceil(F.col(_N) / 2) - 1).cast("long"))
    picked = _pick(numbered, targets, groups, value, _RANK)
    return picked.select(*groups, F.col(f"{_RANK}_value").alias(out))


def quantiles(df: DataFrame, groups: Sequence[str], value: str,
              probs: Sequence[float]) -> DataFrame:
    """Per group and probability p, the quantile interpolated linearly between
    order statistics at position (n − 1) × p (R's and numpy's default).

    Returns (groups…, p, quantile, n) for groups with a present value.
    """
    numbered, stats = _numbered(df, groups, value)
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    with_p = stats.select("*", F.explode(probs_arr).alias(_P))
    pos = (F.col(_N) - 1) * F.col(_P)
    targets = (with_p.withColumn("_pos", pos)
               .withColumn("_lo", F.floor("_pos").cast("long"))
               .withColumn("_hi", F.ceil("_pos").cast("long")))
    lo = _pick(numbered, targets, groups, value, "_lo")
    both = _pick(numbered, lo, groups, value, "_hi")
    frac = F.col("_pos") - F.col("_lo")
    q = F.col("_lo_value") + frac * (F.col("_hi_value") - F.col("_lo_value"))
    return both.select(*groups, F.col(_P).alias("p"), q.alias("quantile"),
                       F.col(_N).alias("n"))


def medians(df: DataFrame, groups: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Per group, the exact median: the mean of the two middle values when even."""
    out = out or value
    return quantiles(df, groups, value, [0.5]).select(*groups, F.col("quantile").alias(out))


def unpivot_columns(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
                    name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Long form (ids…, column name, value as double) of several numeric columns."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(ids), list(columns), name_col, value_col)


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     margin: float = 0.001) -> DataFrame:
    """Exact quantiles of whole columns, interpolated as by ``quantiles``:
    (column_name, p, quantile, n) for columns with a present value.

    ``df`` is read three times, so pass a stored table.  The ranges reach ``margin``
    of all ranks to either side, ten times the sketches' error.  Only their bounds
    and counts reach Spark's driver: one row for each column and probability.
    """
    spark = df.sparkSession
    values = unpivot_columns(df, columns).where("value IS NOT NULL AND NOT isnan(value)")
    edges = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    sketches = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", edges, int(10 / margin)).alias("at")).collect()
    ranges = [(r.column_name, float(p), r.n, r["at"][2 * k], r["at"][2 * k + 1])
              for r in sketches for k, p in enumerate(probs)]

    def ranged(rows: list[tuple]) -> DataFrame:
        """Each value with the ranges of its column, of which there are a fixed few."""
        schema = "column_name string, p double, _all long, _low double, _high double"
        return values.join(F.broadcast(spark.createDataFrame(rows, schema)), "column_name")

    counts = {(r.column_name, r.p): (r.below, r.up_to) for r in ranged(ranges).groupBy("column_name", "p").agg(
        F.count_if(F.expr("value < _low")).alias("below"), F.count_if(F.expr("value <= _high")).alias("up_to")).collect()}
    known = []
    for k, (name, p, n, _, _) in enumerate(ranges):
        below, up_to = counts[name, p]
        if not (below <= math.floor((n - 1) * p) and math.ceil((n - 1) * p) < up_to):
            # So few values that the margin is less than one of them: take all.
            below, ranges[k] = 0, (name, p, n, -math.inf, math.inf)
        known.append((name, p, n, below))
    inside = ranged(ranges).where("value BETWEEN _low AND _high").select("column_name", "p", "value")
    numbered, starts = _numbered(inside, ["column_name", "p"], "value")
    position = (F.col("_all") - 1) * F.col("p")
    targets = (F.broadcast(spark.createDataFrame(known, "column_name string, p double, _all long, _below long"))
               .join(starts.drop(_N), ["column_name", "p"]).withColumn("_pos", position)
               .withColumn("_lo", F.floor("_pos").cast("long") - F.col("_below"))
               .withColumn("_hi", F.ceil("_pos").cast("long") - F.col("_below")))
    both = _pick(numbered, _pick(numbered, targets, [], "value", "_lo"), [], "value", "_hi")
    between = (F.col("_pos") - F.floor("_pos")) * (F.col("_hi_value") - F.col("_lo_value"))
    return both.select("column_name", "p", (F.col("_lo_value") + between).alias("quantile"), F.col("_all").alias("n"))


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact median of each column over its present values: (column_name, median)."""
    return column_quantiles(df, columns, [0.5]).select("column_name", F.col("quantile").alias("median"))


def column_median_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column as driver-side numbers (one per column).

    Only the picked order statistics reach the driver: two values per column.
    """
    rows = column_medians(df, columns).collect()
    found = {r["column_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in columns}


def fill_missing(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace NULL and NaN in each column of ``fills`` by its fill value."""
    out = []
    for c in df.columns:
        if c in fills and fills[c] is not None:
            v = F.col(c)
            out.append(F.when(v.isNull() | F.isnan(v), F.lit(float(fills[c])))
                       .otherwise(v).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def approx_medians(df: DataFrame, groups: Sequence[str], columns: Sequence[str],
                   relative_error: float = 0.1) -> DataFrame:
    """Per group, approximate lower medians of several columns within a rank error.

    ``percentile_approx`` merges bounded-size sketches, so even a hot group
    needs only a fixed amount of memory per partial aggregate.
    """
    # The sketch is sized 100 times finer than the allowed error, so merging
    # partial sketches from many tasks stays well inside the bound.
    accuracy = max(1000, int(round(100.0 / relative_error)))
    return df.groupBy(*groups).agg(*[
        F.percentile_approx(F.col(c), 0.5, accuracy).alias(c) for c in columns])


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
