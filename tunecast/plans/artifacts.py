"""Materialised artefacts shared by the jobs of one input folder.

Building the catalog and fitting the forest are the expensive steps; every
lookup, scoring and evaluation job reads their written output instead of
recomputing them.  An artefact is written once per input folder under the shared
checkpoint folder and found again there, also by later sessions.  Its name holds
the sizes and modification times of its source files, so a changed input is
rebuilt, never reused.
Reading the written Parquet back also cuts the lineage: a lost executor
re-reads files instead of recomputing the joins.
"""

from __future__ import annotations

import hashlib
import json
import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.operators import prepare
from tunecast.operators.forecast import artist_medians
from tunecast.operators.matching import MatchIndex
from tunecast.operators.training import fit_forest, labelled, split_flag, split_metrics
from tunecast.plans.notes import exists, read_note, write_note
from tunecast.schemas import CATALOG_COLUMNS, FEATURES
from tunecast.session import run_dir, shared_dir
from tunecast.sources.sinks import export_catalog
from tunecast.sources.tables import Tables, table_path

_LOCK = threading.Lock()
_MEMO: dict[tuple, object] = {}

#: Raise it when a change of the rules makes stored artefacts out of date.
RULES_VERSION = 2

CATALOG_SOURCES = ("songs", "plays", "downloads", "mismatch_log")


def _fingerprint(spark: SparkSession, base_dir: str, names: tuple[str, ...], extra=()) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamp = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
        fs = path.getFileSystem(conf)
        total, latest = 0, 0
        for status in fs.listStatus(path) if fs.getFileStatus(path).isDirectory() \
                else [fs.getFileStatus(path)]:
            total += status.getLen()
            latest = max(latest, status.getModificationTime())
        stamp.append((name, total, latest))
    blob = json.dumps([RULES_VERSION, base_dir, stamp, list(extra)], sort_keys=True)
    return hashlib.sha1(blob.encode()).hexdigest()[:16]


def _places(value) -> list[str]:
    """Paths that an artefact's value names."""
    if isinstance(value, str):
        return [value]
    return [v for k, v in value.items() if k.endswith("_path")]


def _memo(spark: SparkSession, key: tuple, build):
    """The artefact ``key``: from this process, else as stored by an earlier
    session, else built now and stored."""
    folder, name = f"{shared_dir(spark)}/tunecast/artefacts", "-".join(key)
    full = (spark.sparkContext.applicationId, folder, name)
    with _LOCK:
        if full in _MEMO:
            return _MEMO[full]
    value = read_note(spark, folder, name)
    if value is None or not all(exists(spark, p) for p in _places(value)):
        value = build()
        write_note(spark, folder, name, value)
    with _LOCK:
        _MEMO.setdefault(full, value)
        return _MEMO[full]


def write_catalog(spark: SparkSession, base_dir: str, out_dir: str,
                  with_song_columns: bool = True) -> str:
    """Build the catalog from the raw tables and write it as Parquet.

    Two writes: the numbered, un-imputed rows first (so the median job and the
    fill read files rather than re-running the joins), then the final table.
    The text export and its gzip copy are written beside it.
    """
    t = Tables(spark, base_dir)
    rows = prepare.catalog_rows(t.songs, t.plays, t.downloads, t.mismatch_log,
                                keep_song_columns=with_song_columns)
    numbered = prepare.number_catalog(rows)
    numbered.write.mode("overwrite").parquet(f"{out_dir}/numbered")
    staged = spark.read.parquet(f"{out_dir}/numbered")
    final = prepare.impute_catalog(staged)
    extra = ["track_id", "norm_year", "norm_duration"] if with_song_columns else ["track_id"]
    final.select("catalog_id", *CATALOG_COLUMNS, *extra) \
        .write.mode("overwrite").parquet(f"{out_dir}/catalog")
    written = spark.read.parquet(f"{out_dir}/catalog")
    export_catalog(written, f"{out_dir}/catalog_text", f"{out_dir}/catalog_text_gz")
    return f"{out_dir}/catalog"


def catalog_path(spark: SparkSession, base_dir: str) -> str:
    """Path of this session's catalog for ``base_dir``; built on first use."""
    key = ("catalog", _fingerprint(spark, base_dir, CATALOG_SOURCES))
    return _memo(spark, key, lambda: write_catalog(spark, base_dir, run_dir(spark, "catalog")))


def catalog_table(spark: SparkSession, base_dir: str, extended: bool = False) -> DataFrame:
    """The catalog (catalog_id + nine columns); ``extended`` adds track_id,
    norm_year and norm_duration of the song each row was built from."""
    df = spark.read.parquet(catalog_path(spark, base_dir))
    return df if extended else df.select("catalog_id", *CATALOG_COLUMNS)


def catalog_folder(spark: SparkSession, base_dir: str) -> str:
    return catalog_path(spark, base_dir).rsplit("/", 1)[0]


def medians_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The artists' exact lower medians, written once beside the catalog."""
    def build() -> str:
        path = f"{catalog_folder(spark, base_dir)}/artist_medians"
        artist_medians(catalog_table(spark, base_dir)).write.mode("overwrite").parquet(path)
        return path
    key = ("medians", _fingerprint(spark, base_dir, CATALOG_SOURCES))
    return spark.read.parquet(_memo(spark, key, build))


def match_index(spark: SparkSession, base_dir: str, max_edits: int = 2) -> MatchIndex:
    """The matcher's catalog-side tables, written once beside the catalog."""
    def build() -> str:
        path = f"{catalog_folder(spark, base_dir)}/match_index_{max_edits}"
        return MatchIndex.build(catalog_table(spark, base_dir), max_edits).write(path)
    key = ("index", _fingerprint(spark, base_dir, CATALOG_SOURCES, (max_edits,)))
    return MatchIndex.read(spark, _memo(spark, key, build), max_edits)


def fit_and_save(spark: SparkSession, catalog: DataFrame, out_dir: str, num_trees: int,
                 depth: int, seed: int, features=FEATURES) -> dict:
    """Fit one forest on the seeded training split, save it, measure it."""
    rows = labelled(catalog).withColumn("_is_test", split_flag("catalog_id", seed))
    train = rows.where(~F.col("_is_test")).drop("_is_test")
    test = rows.where(F.col("_is_test")).drop("_is_test")
    model = fit_forest(train, features, num_trees, depth, seed)
    model.write().overwrite().save(out_dir)
    metrics = split_metrics(model, train, test)
    metrics.update({"num_trees": num_trees, "depth": depth, "model_path": out_dir})
    return metrics


def forest(spark: SparkSession, base_dir: str, num_trees: int = 110, depth: int = 13,
           seed: int = 42) -> dict:
    """The saved forest for ``base_dir`` and its metrics; fitted on first use."""
    key = ("forest", _fingerprint(spark, base_dir, CATALOG_SOURCES, (num_trees, depth, seed)))

    def build() -> dict:
        out = f"{catalog_folder(spark, base_dir)}/models/{num_trees}-{depth}-{seed}"
        return fit_and_save(spark, catalog_table(spark, base_dir), out, num_trees, depth, seed)
    return _memo(spark, key, build)


def load_forest(spark: SparkSession, base_dir: str, **params) -> PipelineModel:
    """Load the saved forest (the scoring jobs never train)."""
    return PipelineModel.load(forest(spark, base_dir, **params)["model_path"])


def sweep(spark: SparkSession, base_dir: str, trees=None, depths=None, seed: int = 42) -> dict:
    """The tuning sweep for ``base_dir``: run once, then reused.

    Returns {"runs": [...], "metrics_path": path of the per-run metrics}.
    """
    from tunecast.operators import training
    from tunecast.operators.evaluate import metrics_frame, write_run_metrics
    trees = tuple(trees or training.TREE_GRID)
    depths = tuple(depths or training.DEPTH_GRID)
    key = ("sweep", _fingerprint(spark, base_dir, CATALOG_SOURCES, (trees, depths, seed)))

    def build() -> dict:
        out = f"{catalog_folder(spark, base_dir)}/sweep"
        runs = training.sweep_forest(catalog_table(spark, base_dir), f"{out}/models",
                                     trees, depths, seed)
        path = write_run_metrics(metrics_frame(spark, runs), f"{out}/metrics")
        return {"runs": runs, "metrics_path": path}
    return _memo(spark, key, build)
