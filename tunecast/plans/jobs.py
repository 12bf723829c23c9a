"""Jobs over a folder of raw tables: each takes (spark, tables_dir) and
returns a DataFrame.

These are the entry points a scheduler calls.  They read the raw Parquet
tables with declared schemas, run the operators and, where the job's purpose
is to produce a table or model, write it below the shared checkpoint folder
before returning what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunecast.functions import features as fx
from tunecast.operators import audit, forecast, gaps, matching, prepare
from tunecast.plans import artifacts
from tunecast.schemas import FEATURES, TABLE_SCHEMAS
from tunecast.session import run_dir
from tunecast.sources import text as textio
from tunecast.sources.tables import Tables, table_path

REQUEST_OUT = ["request_id", "artist", "title", "match_kind", "catalog_id",
               "predicted_downloads"]


# ------------------------------------------------------------- popularity

def count_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes per track (repeated likes count again)."""
    return prepare.count_likes(Tables(spark, tables_dir).likes)


def sum_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total plays per song."""
    return prepare.sum_plays(Tables(spark, tables_dir).plays)


def remove_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play totals without the songs named in the mismatch log."""
    t = Tables(spark, tables_dir)
    return prepare.remove_mismatches(t.plays, t.mismatch_log)


def attach_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each song with its play total and like count."""
    t = Tables(spark, tables_dir)
    return prepare.attach_popularity(t.songs, t.plays, t.likes, t.mismatch_log)


def rank_by_likes(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Tracks ranked by like count."""
    return prepare.rank_by_likes(Tables(spark, tables_dir).likes, k)


# ------------------------------------------------------------------ sales

def attach_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales left-joined to songs on normalised names."""
    t = Tables(spark, tables_dir)
    return prepare.attach_downloads(t.songs, t.downloads)


def unmatched_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs whose downloads are missing after the sales join."""
    t = Tables(spark, tables_dir)
    return prepare.unmatched_songs(t.songs, t.downloads)


def merge_song_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full song record: sales view plus popularity view."""
    t = Tables(spark, tables_dir)
    return prepare.merge_song_tables(t.songs, t.plays, t.likes, t.downloads, t.mismatch_log)


def confidence_cohort(spark: SparkSession, tables_dir: str,
                      levels: tuple[str, ...] = ("excellent",)) -> DataFrame:
    """Sales rows of the given confidence levels."""
    return prepare.confidence_cohort(Tables(spark, tables_dir).downloads, levels)


def weighted_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows with the confidence-weighted label."""
    return prepare.weighted_sales(Tables(spark, tables_dir).downloads)


def normalize_key_columns(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Normalised sales names; the normalised song name subset is written aside."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_dir(spark, "normalized_names")
    sales = prepare.normalize_downloads(t.downloads)
    subset = prepare.song_name_subset(t.songs, normalise=True)
    sales.write.mode("overwrite").parquet(f"{out_dir}/downloads")
    subset.write.mode("overwrite").parquet(f"{out_dir}/song_names")
    return spark.read.parquet(f"{out_dir}/downloads")


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song name subset: ids, artist name and title."""
    return prepare.song_name_subset(Tables(spark, tables_dir).songs)


# ------------------------------------------------------------ song rules

def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised artist name and title of every song row."""
    songs = Tables(spark, tables_dir).songs
    from tunecast.functions.text import normalize_text as norm
    return songs.select("track_id", norm("artist_name").alias("artist"),
                        norm("title").alias("title"))


def clean_hotness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song hotness kept only strictly inside (0.1, 1)."""
    songs = Tables(spark, tables_dir).songs
    return songs.select("track_id", "song_hotttnesss",
                        fx.clean_hotness("song_hotttnesss").alias("norm_song_hotness"))


def played_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each song was played and carries a raw hotness."""
    t = Tables(spark, tables_dir)
    totals = prepare.remove_mismatches(t.plays, t.mismatch_log) \
        .withColumnRenamed("plays", "plays_total")
    return t.songs.join(totals, "song_id", "left").select(
        "track_id", "song_id", "plays_total",
        fx.played_flag("plays_total", "song_hotttnesss").alias("bin_plays"))


def duration_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band of the audible length between fade-in end and fade-out start."""
    songs = Tables(spark, tables_dir).songs
    return songs.select("track_id", fx.duration_band("end_of_fade_in", "start_of_fade_out")
                        .alias("norm_duration"))


def fill_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year with missing as 0."""
    songs = Tables(spark, tables_dir).songs
    return songs.select("track_id", fx.fill_year("year").alias("norm_year"))


def square_loudness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loudness squared."""
    songs = Tables(spark, tables_dir).songs
    return songs.select("track_id", fx.square("loudness").alias("loudness_sq"))


def extra_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plausible-duration and liked flags, and tempo."""
    t = Tables(spark, tables_dir)
    jams = prepare.count_likes(t.likes)
    return t.songs.join(jams, "track_id", "left").select(
        "track_id", fx.duration_plausible("duration").alias("bin_duration"),
        fx.liked_flag("jams").alias("bin_jams"), F.col("tempo").alias("bin_tempo"))


def validity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven validity checks per song row."""
    songs = Tables(spark, tables_dir).songs
    return songs.select("track_id", *fx.validity_flags())


def audit_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of faulty rows per check of the raw tables.

    The faulty rows themselves are written below ``out_dir``, one folder per table.
    """
    out_dir = out_dir or run_dir(spark, "faulty_rows")
    # Read as they are: a repeated row must repeat its NaN values too.
    raw = {name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name)) for name in audit.CHECKS}
    songs = raw["songs"]
    faulty = {"songs": audit.faulty_songs(songs), "downloads": audit.faulty_downloads(raw["downloads"], songs),
              "likes": audit.without_song(raw["likes"], songs, "track_id"),
              "plays": audit.without_song(raw["plays"], songs, "song_id"),
              "tracks": audit.without_song(raw["tracks"], songs, "track_id")}
    report = []
    for name, rows in faulty.items():
        rows.write.parquet(f"{out_dir}/{name}")
        found = dict(spark.read.parquet(f"{out_dir}/{name}").groupBy("problem").agg(F.sum("times")).collect())
        total = raw[name].count()
        report += [(name, problem, total, found.get(problem, 0)) for problem in audit.CHECKS[name]]
    return spark.createDataFrame(report, "source string, problem string, rows bigint, faulty bigint")


# ---------------------------------------------------------------- sources

def read_songs_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient scan of the raw song export."""
    return textio.read_songs_lenient(Tables(spark, tables_dir).song_dump)


def read_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict typed scan of the raw song export."""
    return textio.read_song_export(Tables(spark, tables_dir).song_dump)


def extract_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(song_id, track_id) pairs of the mismatch log."""
    return textio.extract_mismatches(Tables(spark, tables_dir).mismatch_log)


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests split into normalised artist and title."""
    return textio.parse_requests(Tables(spark, tables_dir).requests)


# ---------------------------------------------------------------- catalog

def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-feature catalog, written as Parquet and as ';' text."""
    return artifacts.catalog_table(spark, tables_dir)


def drop_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with a label."""
    return artifacts.catalog_table(spark, tables_dir).where(F.col("dow_conf").isNotNull())


def artist_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower medians of the zero-filled catalog per artist."""
    return artifacts.medians_table(spark, tables_dir)


def artist_medians_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians per artist within a 10% rank error."""
    return forecast.artist_medians(artifacts.catalog_table(spark, tables_dir), approximate=True)


# --------------------------------------------------------------- matching

def _requests_and_catalog(spark: SparkSession, tables_dir: str):
    req = textio.parse_requests(Tables(spark, tables_dir).requests)
    return req, artifacts.catalog_table(spark, tables_dir)


def _requests_and_index(spark: SparkSession, tables_dir: str):
    req = textio.parse_requests(Tables(spark, tables_dir).requests)
    return req, artifacts.match_index(spark, tables_dir)


def match_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest catalog row with the request's exact name pair."""
    req, index = _requests_and_index(spark, tables_dir)
    return matching.match_exact(req, index.pairs)


def known_name_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each request's artist and title occur in the catalog."""
    req, index = _requests_and_index(spark, tables_dir)
    return matching.known_name_flags(req, index.pairs)


def match_fuzzy_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best row of the request's artist whose title covers the request's."""
    req, index = _requests_and_index(spark, tables_dir)
    return matching.match_fuzzy_title(req, index)


def match_fuzzy_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best row with the request's title whose artist covers the request's."""
    req, index = _requests_and_index(spark, tables_dir)
    return matching.match_fuzzy_artist(req, index)


def match_fuzzy_both(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best row covering both the request's artist and title."""
    req, index = _requests_and_index(spark, tables_dir)
    return matching.match_fuzzy_both(req, index)


def resolve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match cascade: one feature row, or none, per request."""
    req, cat = _requests_and_catalog(spark, tables_dir)
    meds = artifacts.medians_table(spark, tables_dir)
    index = artifacts.match_index(spark, tables_dir)
    out = forecast.resolve_requests(req, cat, meds, index)
    return out.select("request_id", "match_kind", "catalog_id", *FEATURES)


def catalog_gaps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requested songs that the catalog lacks, to decide what to add next."""
    req, index = _requests_and_index(spark, tables_dir)
    cached: list = []
    out_dir = out_dir or run_dir(spark, "catalog_gaps")
    gaps.catalog_gaps(req, index, cached).write.mode("overwrite").parquet(out_dir)
    forecast.release(cached)
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- forecast

def predict_downloads(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """One forecast per request through the cascade and the saved forest.

    The forest is loaded from where the training job saved it; all requests
    are answered in one job and the answers are written keyed by request_id.
    """
    req, cat = _requests_and_catalog(spark, tables_dir)
    meds = artifacts.medians_table(spark, tables_dir)
    index = artifacts.match_index(spark, tables_dir)
    model = artifacts.load_forest(spark, tables_dir)
    cached: list = []
    answers = forecast.predict_downloads(req, cat, meds, index, model, cached)
    out_dir = out_dir or run_dir(spark, "predictions")
    answers.write.mode("overwrite").parquet(out_dir)
    forecast.release(cached)
    return spark.read.parquet(out_dir).select(*REQUEST_OUT)


def train_forest(spark: SparkSession, tables_dir: str, num_trees: int = 110,
                 depth: int = 13, seed: int = 42) -> DataFrame:
    """Fit, save and measure the download forest; one metrics row."""
    m = artifacts.forest(spark, tables_dir, num_trees, depth, seed)
    from tunecast.operators.evaluate import metrics_frame, write_run_metrics
    frame = metrics_frame(spark, [m])
    write_run_metrics(frame, f"{artifacts.catalog_folder(spark, tables_dir)}/run_metrics")
    return frame.select("num_trees", "depth", "train_rows", "test_rows", "train_rmse",
                        "test_rmse", "train_mse", "test_mse", "train_variance_ratio",
                        "test_variance_ratio", "train_r2", "test_r2")



def retrain_forest(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                   settings: tuple[tuple[int, int], ...] = ((100, 10), (110, 13))) -> DataFrame:
    """Train a forest for each (trees, depth), each in a session of its own that
    knows only the model store, and return the store's history."""
    from tunecast.plans import model_store
    store_dir = store_dir or run_dir(spark, "model_store")
    for num_trees, depth in settings:
        session = spark.newSession()
        model_store.retrain(session, artifacts.catalog_table(session, tables_dir), store_dir, num_trees, depth)
    return model_store.history(spark, store_dir)


def extend_catalog(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the text delivery of further songs and return the extended catalog;
    unreadable lines are set aside in the store."""
    from tunecast.plans import deliveries
    store_dir = store_dir or run_dir(spark, "extended_catalog")
    deliveries.load_delivery(spark, Tables(spark, tables_dir).song_dump, store_dir)
    return spark.read.parquet(deliveries.write_extended_catalog(spark, tables_dir, store_dir))


def also_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every song the ten songs with the most similar listeners."""
    from tunecast.operators import similar_songs
    t = Tables(spark, tables_dir)
    return similar_songs.also_played(t.plays, t.mismatch_log)


# ---------------------------------------------------------- profiles

def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct songs with missing values filled by exact column medians."""
    from tunecast.operators.profile import impute_median as impute
    return impute(Tables(spark, tables_dir).songs)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric song column."""
    from tunecast.operators.profile import profile_columns as profile
    return profile(Tables(spark, tables_dir).songs)


def screen_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric song columns that are constant or mostly missing or zero."""
    from tunecast.operators.profile import screen_features as screen
    return screen(Tables(spark, tables_dir).songs)


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each catalog feature with the label."""
    from tunecast.operators.profile import feature_correlations as corr
    return corr(artifacts.catalog_table(spark, tables_dir))


def hotness_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotness distribution of highly downloaded catalog songs."""
    from tunecast.operators.profile import hotness_histogram as hist
    return hist(artifacts.catalog_table(spark, tables_dir))


# ------------------------------------------------------- vocabularies

def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids for distinct normalised artists and titles."""
    from tunecast.operators import vocabulary as vocab
    return vocab.build_vocabulary(vocab.song_names(Tables(spark, tables_dir).songs))


def encode_names(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Artist and title ids for every song; both vocabularies are written."""
    from tunecast.operators import vocabulary as vocab
    # Only names of songs that get both ids are numbered, so the ids are dense.
    songs = Tables(spark, tables_dir).songs.where("artist_name IS NOT NULL AND title IS NOT NULL")
    out_dir = out_dir or run_dir(spark, "vocabulary")
    vocab.build_vocabulary(vocab.song_names(songs)).write.mode("overwrite") \
        .partitionBy("kind").parquet(f"{out_dir}/vocabulary")
    written = spark.read.parquet(f"{out_dir}/vocabulary")
    return vocab.encode_names(songs, written)


def name_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised names in songs, in sales and in both."""
    from tunecast.operators import vocabulary as vocab
    t = Tables(spark, tables_dir)
    return vocab.name_overlap(t.songs, t.downloads)


def name_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song names absent from the sales table, sorted."""
    from tunecast.operators import vocabulary as vocab
    t = Tables(spark, tables_dir)
    return vocab.name_difference(t.songs, t.downloads)


# ------------------------------------------------------------ sampling

def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 90/10 split of the labelled catalog."""
    from tunecast.operators.training import train_test_split as split
    return split(artifacts.catalog_table(spark, tables_dir), seed)


def sample_with_rest(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Fixed-size 10% sample of the catalog and its complement."""
    from tunecast.operators.sampling import sample_with_rest as sample
    return sample(artifacts.catalog_table(spark, tables_dir), "catalog_id", 0.1, seed)


def stratified_sample(spark: SparkSession, tables_dir: str, n: int = 100,
                      seed: int = 42) -> DataFrame:
    """Up to n labelled songs per confidence level and download band."""
    from tunecast.operators import sampling
    t = Tables(spark, tables_dir)
    population = sampling.labelled_population(prepare.attach_downloads(t.songs, t.downloads))
    return sampling.stratified_sample(population, n=n, seed=seed).select(
        *sampling.SAMPLE_COLUMNS)


# ------------------------------------------------------------ training

def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and feature vector per labelled catalog row."""
    from tunecast.operators.training import assemble_features as assemble
    return assemble(artifacts.catalog_table(spark, tables_dir))


def score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floored forecasts of the saved forest for every catalog row."""
    from tunecast.operators.training import score_rows as score
    model = artifacts.load_forest(spark, tables_dir)
    return score(model, artifacts.catalog_table(spark, tables_dir))


def save_load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the fitted forest before and after a save and reload in
    a fresh session."""
    from pyspark.ml import PipelineModel
    from tunecast.operators.training import fit_forest, split_parts
    catalog = artifacts.catalog_table(spark, tables_dir)
    train, _ = split_parts(catalog)
    model = fit_forest(train)
    path = f"{run_dir(spark, 'models')}/forest"
    model.write().overwrite().save(path)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    before = model.transform(catalog).select("catalog_id", F.col("prediction").alias("before"))
    after = reloaded.transform(fresh.read.parquet(artifacts.catalog_path(spark, tables_dir))) \
        .select("catalog_id", F.col("prediction").alias("after"))
    out_dir = run_dir(spark, "model_check")
    before.join(after, "catalog_id").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


SWEEP_COLUMNS = ["num_trees", "depth", "model_bytes", "train_rows", "test_rows", "train_rmse",
                 "test_rmse", "train_mse", "test_mse", "train_variance_ratio",
                 "test_variance_ratio", "train_r2", "test_r2"]


def sweep_forest(spark: SparkSession, tables_dir: str, trees=None, depths=None,
                 seed: int = 42) -> DataFrame:
    """One forest per grid cell on a shared split; models and metrics written
    (metrics partitioned by run)."""
    result = artifacts.sweep(spark, tables_dir, trees, depths, seed)
    return spark.read.parquet(result["metrics_path"]).select(*SWEEP_COLUMNS)


def write_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sweep's metrics stored one folder per '<trees>-<depth>' and read back."""
    from tunecast.operators.evaluate import write_run_metrics as write
    runs = sweep_forest(spark, tables_dir)
    path = write(runs, f"{run_dir(spark, 'run_metrics')}")
    return spark.read.parquet(path).select(
        "run_name", "num_trees", "depth", "train_rmse", "test_rmse", "train_mse", "test_mse",
        "train_variance_ratio", "test_variance_ratio")


def select_model(spark: SparkSession, tables_dir: str,
                 budget_bytes: int = 50 * 1024 * 1024) -> DataFrame:
    """Best sweep run whose saved model fits the size budget."""
    from tunecast.operators.training import select_model as select
    return select(sweep_forest(spark, tables_dir), budget_bytes)


def _baseline_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = artifacts.catalog_table(spark, tables_dir, extended=True)
    return cat.where(F.col("dow_conf").isNotNull() & F.col("norm_duration").isNotNull())


BASELINE_FEATURES = FEATURES + ["norm_year", "norm_duration"]


def linear_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients with standard errors, t and p values."""
    from tunecast.operators.training import linear_baseline as ols
    _, _, table = ols(_baseline_rows(spark, tables_dir), BASELINE_FEATURES)
    return spark.createDataFrame(
        table, "term string, coefficient double, std_error double, t_value double, "
               "p_value double")


def residual_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual quantiles of the linear baseline beside normal quantiles."""
    from statistics import NormalDist
    from tunecast.operators.quantiles import quantiles
    from tunecast.operators.training import linear_baseline as ols
    rows = _baseline_rows(spark, tables_dir)
    model, assembler, _ = ols(rows, BASELINE_FEATURES)
    fitted = model.transform(assembler.transform(rows.select(*BASELINE_FEATURES, "dow_conf")))
    resid = fitted.select((F.col("dow_conf") - F.col("prediction")).alias("r"),
                          F.lit("all").alias("_g"))
    probs = [round(i / 100, 2) for i in range(1, 100)]
    qs = quantiles(resid, ["_g"], "r", probs)
    normal = spark.createDataFrame([(p, NormalDist().inv_cdf(p)) for p in probs],
                                   "p double, normal_quantile double")
    return qs.select("p", F.col("quantile").alias("residual_quantile")) \
        .join(F.broadcast(normal), "p").select("p", "residual_quantile", "normal_quantile")


def error_by_tree_count(spark: SparkSession, tables_dir: str,
                        counts=(10, 50, 100, 200, 300, 500)) -> DataFrame:
    """Holdout MSE of an eight-feature forest as trees are added."""
    from tunecast.operators.training import error_by_tree_count as curve
    rows = curve(_baseline_rows(spark, tables_dir), BASELINE_FEATURES, run_dir(spark, "tree_curve"), counts)
    return spark.createDataFrame([(r["num_trees"], r["test_mse"]) for r in rows],
                                 "num_trees int, test_mse double")


def compare_feature_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error with each feature left out of the forest."""
    from tunecast.operators.training import compare_feature_sets as compare
    rows = compare(artifacts.catalog_table(spark, tables_dir))
    return spark.createDataFrame(
        [(r["dropped"], r["test_rmse"], r["test_r2"], r["delta_rmse"]) for r in rows],
        "dropped string, test_rmse double, test_r2 double, delta_rmse double")


# ------------------------------------------------------------- evaluation

def _truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the label of the lowest catalog row with its exact pair."""
    req, cat = _requests_and_catalog(spark, tables_dir)
    exact = matching.match_exact(req, artifacts.match_index(spark, tables_dir).pairs).where("catalog_id IS NOT NULL")
    return exact.join(cat.select("catalog_id", F.col("dow_conf").alias("truth")), "catalog_id") \
        .where(F.col("truth").isNotNull()).select("request_id", "truth")


def pair_with_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast beside the request's true label."""
    preds = predict_downloads(spark, tables_dir)
    return preds.join(_truth(spark, tables_dir), "request_id").select(
        "request_id", "predicted_downloads", "truth",
        (F.col("predicted_downloads") - F.col("truth")).alias("error"))


def mse_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of the forest and of a zero forecast."""
    from tunecast.operators.evaluate import mse_by_model as grade
    paired = pair_with_truth(spark, tables_dir)
    # Both models' forecasts come from one pass over the pairs.
    forecasts = F.array(*[F.struct(F.lit(name).alias("model"), value.cast("int").alias("prediction"))
                          for name, value in (("forest", F.col("predicted_downloads")), ("zero", F.lit(0)))])
    return grade(paired.select(F.inline(forecasts), "truth"))


def evaluate_predictions(spark: SparkSession, tables_dir: str, n: int = 100,
                         seed: int = 42) -> DataFrame:
    """Stratified labelled songs sent through the request path; absolute
    error summarised per confidence level and download band."""
    from tunecast.operators.evaluate import error_summary
    sample = stratified_sample(spark, tables_dir, n, seed)
    numbered = sample.withColumn("request_id", F.xxhash64(
        "track_id", "norm_artistname", "norm_title", "confidence", "dow_conf"))
    requests = numbered.select(
        "request_id", F.concat_ws(";", F.coalesce("norm_artistname", F.lit("")),
                                  F.coalesce("norm_title", F.lit(""))).alias("line"),
        F.current_timestamp().alias("received_at"))
    parsed = textio.parse_requests(requests)
    cat = artifacts.catalog_table(spark, tables_dir)
    cached: list = []
    answers = forecast.predict_downloads(
        parsed, cat, artifacts.medians_table(spark, tables_dir),
        artifacts.match_index(spark, tables_dir), artifacts.load_forest(spark, tables_dir),
        cached)
    errors = numbered.join(answers.select("request_id", "predicted_downloads"), "request_id") \
        .withColumn("error", F.abs(F.col("predicted_downloads") - F.col("dow_conf")))
    out_dir = run_dir(spark, "evaluation")
    errors.write.mode("overwrite").partitionBy("confidence", "band").parquet(f"{out_dir}/errors")
    forecast.release(cached)
    written = spark.read.parquet(f"{out_dir}/errors")
    return error_summary(written, ["confidence", "band"], "error", "mae")


# --------------------------------------------------------------- text io

def export_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's nine columns as exported (rounded to six decimals)."""
    from tunecast.sources.sinks import export_rows
    return export_rows(artifacts.catalog_table(spark, tables_dir))


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported catalog text read back with its declared schema."""
    from tunecast.sources.sinks import read_catalog as read
    return read(spark, f"{artifacts.catalog_folder(spark, tables_dir)}/catalog_text")


def read_catalog_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gzip export read for lookup with missing numbers as zero."""
    from tunecast.sources.sinks import read_catalog_zero_filled as read
    return read(spark, f"{artifacts.catalog_folder(spark, tables_dir)}/catalog_text_gz")


def write_delimited(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Play totals written as ';' text with a header and read back."""
    from tunecast.schemas import PLAY_TOTALS
    from tunecast.sources.sinks import read_delimited, write_delimited as write
    t = Tables(spark, tables_dir)
    path = f"{run_dir(spark, 'delimited')}/play_totals"
    write(prepare.remove_mismatches(t.plays, t.mismatch_log), path, single_file=single_file)
    return read_delimited(spark, path, PLAY_TOTALS)


# ---------------------------------------------------------------- tracks

def _tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).tracks


def extract_track_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width timbre and pitch features per track; unreadable records
    are reported aside and the table is written as ';' text."""
    from tunecast.operators import tracks as tr
    from tunecast.sources.sinks import write_delimited as write
    good, bad = tr.well_formed(_tracks(spark, tables_dir))
    out_dir = run_dir(spark, "track_features")
    bad.select("track_id").write.mode("overwrite").parquet(f"{out_dir}/rejected")
    feats = tr.extract_track_features(good)
    feats.write.mode("overwrite").parquet(f"{out_dir}/features")
    written = spark.read.parquet(f"{out_dir}/features")
    write(written, f"{out_dir}/features_text")
    return written


def attach_audio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs with their tracks' bucket features."""
    from tunecast.operators import tracks as tr
    t = Tables(spark, tables_dir)
    return tr.attach_audio_features(t.songs, tr.extract_track_features(t.tracks))


def array_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tunecast.operators import tracks as tr
    return tr.array_means(_tracks(spark, tables_dir))


def array_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tunecast.operators import tracks as tr
    return tr.array_extremes(_tracks(spark, tables_dir))


def bucket_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tunecast.operators import tracks as tr
    return tr.bucket_features(_tracks(spark, tables_dir))


def leading_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tunecast.operators import tracks as tr
    return tr.leading_terms(_tracks(spark, tables_dir))


def term_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tunecast.operators import tracks as tr
    return tr.term_scores(_tracks(spark, tables_dir))


def term_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tunecast.operators import tracks as tr
    return tr.term_value(_tracks(spark, tables_dir))


def artist_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tunecast.operators import tracks as tr
    return tr.artist_counts(_tracks(spark, tables_dir))


def format_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tunecast.operators import tracks as tr
    return tr.format_series(_tracks(spark, tables_dir))


def track_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tunecast.operators import tracks as tr
    return tr.track_features(_tracks(spark, tables_dir))


def match_kind_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per match kind with their share and mean, min and max
    forecast: how the cascade's branches split the incoming requests."""
    answers = predict_downloads(spark, tables_dir)
    # At most six rows, one per match kind: a window over all of them is tiny.
    total = F.sum("requests").over(Window.partitionBy(F.lit(1)))
    per_kind = answers.groupBy("match_kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("predicted_downloads").alias("mean_forecast"),
        F.min("predicted_downloads").alias("min_forecast"),
        F.max("predicted_downloads").alias("max_forecast"))
    return per_kind.select("match_kind", "requests",
                           (F.col("requests") / total).alias("share"),
                           "mean_forecast", "min_forecast", "max_forecast")
