"""Small facts kept beside the tables and models that jobs write.

A note is a JSON file that appears at once, under a name that is never written
again.  So a later session, or another one at work at the same time, reads either
the whole note or none.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    target, fs = _path(spark, path)
    return fs.exists(target)


def write_note(spark: SparkSession, folder: str, name: str, value: object) -> bool:
    """Store ``value`` as ``name`` unless that note exists; tells whether it was stored."""
    final, fs = _path(spark, f"{folder}/{name}.json")
    draft, _ = _path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    fs.mkdirs(final.getParent())
    out = fs.create(draft)
    try:
        out.write(json.dumps(value).encode())
    finally:
        out.close()
    if not fs.exists(final) and fs.rename(draft, final):
        return True
    fs.delete(draft, False)
    return False


def read_notes(spark: SparkSession, folder: str) -> dict[str, object]:
    """All notes of a folder by name, in the order of their names."""
    target, fs = _path(spark, folder)
    if not fs.exists(target):
        return {}
    names = sorted(s.getPath().getName() for s in fs.listStatus(target))
    return {n.removesuffix(".json"): read_note(spark, folder, n.removesuffix(".json"))
            for n in names if n.endswith(".json") and not n.startswith(".")}


def read_note(spark: SparkSession, folder: str, name: str) -> object | None:
    """The value of one note, or None."""
    target, fs = _path(spark, f"{folder}/{name}.json")
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
