"""Session and working-folder helpers.

Jobs that must persist intermediate tables (the catalog, fitted models, metrics)
write below the shared folder the cluster names in ``spark.checkpoint.dir``.
Every run takes a fresh sub-folder so that concurrent runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tunecast", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    Adaptive execution re-plans joins and aggregations from runtime sizes, so a
    side is broadcast only when its measured size is under the threshold and
    skewed partitions are split.  The UI stays off: jobs run unattended.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = path.get() if path.isDefined() else None
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return str(path).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder in use: the session's setting, else the one set on the
    context, else ``fallback``, else a folder in the warehouse, which executors
    reach as well.  Only the last two are set here."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    on_context = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not path and on_context.isDefined():
        return str(on_context.get())
    if not path:
        path = fallback or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set(CHECKPOINT_CONF, path)
    if not on_context.isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tunecast/{job}/{uuid.uuid4().hex}"


def sync_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at the session's setting when the
    context has none yet (``Dataset.checkpoint`` reads the context's)."""
    jsc = spark.sparkContext._jsc.sc()
    if not jsc.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
