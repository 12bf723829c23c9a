"""Column profiles, feature screening and exploratory distributions.

Several columns are profiled in one pass by turning them into long form
(column name, value) and grouping by the column name; quartiles sort only the
values near the wanted ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunecast.operators.prepare import distinct_songs
from tunecast.operators.quantiles import (column_median_values, column_quantiles,
                                          fill_missing, unpivot_columns)
from tunecast.schemas import FEATURES, LABEL
from tunecast.session import sync_checkpoint_dir

IMPUTED_SONG_COLUMNS = ["duration", "loudness", "tempo", "artist_familiarity",
                        "artist_hotttnesss", "song_hotttnesss"]


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the top-level double, float, int and long columns."""
    kinds = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def impute_median(songs: DataFrame, columns: Sequence[str] = IMPUTED_SONG_COLUMNS) -> DataFrame:
    """Distinct songs with NULL/NaN in ``columns`` replaced by each column's
    exact median over the distinct rows (mean of the middle two when even)."""
    sync_checkpoint_dir(songs.sparkSession)
    rows = distinct_songs(songs, ["track_id", *columns]).checkpoint()
    fills = column_median_values(rows, columns)
    return fill_missing(rows, fills).select("track_id", *columns)


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: n, missing, mean, sample stddev, min, max and the
    linearly interpolated quartiles.  NaN counts as missing."""
    columns = list(columns or numeric_columns(df))
    long = unpivot_columns(df, columns).withColumn(
        "value", F.when(~F.isnan("value"), F.col("value")))
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.count(F.lit(1)).alias("_rows"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = column_quantiles(df, columns, [0.25, 0.5, 0.75]) \
        .groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    qs = qs.toDF("column_name", "q1", "median", "q3")
    return basic.join(qs, "column_name", "left").select(
        "column_name", "n", (F.col("_rows") - F.col("n")).alias("missing"), "mean", "stddev",
        "min", "max", "q1", "median", "q3")


def screen_features(df: DataFrame, columns: Sequence[str] | None = None,
                    max_share: float = 0.5) -> DataFrame:
    """Flags columns that are constant, or mostly missing or zero."""
    columns = list(columns or numeric_columns(df))
    long = unpivot_columns(df, columns).withColumn(
        "value", F.when(~F.isnan("value"), F.col("value")))
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("value").alias("_n"),
        F.count_if(F.col("value") == 0).alias("_zeros"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    null_share = (F.col("_rows") - F.col("_n")) / F.col("_rows")
    zero_share = F.col("_zeros") / F.col("_rows")
    constant = F.coalesce(F.col("_min") == F.col("_max"), F.lit(True))
    out = agg.select("column_name", null_share.cast("double").alias("null_share"),
                     zero_share.cast("double").alias("zero_share"), constant.alias("constant"))
    return out.withColumn("to_drop", F.col("constant") | (F.col("null_share") > max_share)
                          | (F.col("zero_share") > max_share))


def feature_correlations(catalog: DataFrame, features: Sequence[str] = FEATURES,
                         label: str = LABEL) -> DataFrame:
    """Pearson correlation of each feature with the label over complete pairs;
    NULL with fewer than two pairs or a side without variance."""
    long = unpivot_columns(catalog, features, [label], "feature", "value")
    both = long.where(F.col("value").isNotNull() & F.col(label).isNotNull())
    agg = both.groupBy("feature").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop("value", label).alias("_cov"),
        F.stddev_pop("value").alias("_sx"), F.stddev_pop(label).alias("_sy"))
    corr = F.when((F.col("pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
                  F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    names = catalog.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(agg, "feature", "left").select(
        "feature", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        corr.alias("correlation"))


def hotness_histogram(catalog: DataFrame, min_label: float = 7000.0, width: float = 0.05,
                      top_bucket: int = 19) -> DataFrame:
    """Buckets of positive song hotness among songs with label > ``min_label``."""
    h = F.col("norm_song_hotness")
    rows = catalog.where((F.col(LABEL) > min_label) & (h > 0))
    bucket = F.when(h >= 1, F.lit(top_bucket)).otherwise(F.floor(h / width)).cast("int")
    return rows.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("songs")) \
        .select("bucket", (F.col("bucket") * width).alias("lower"), "songs")
