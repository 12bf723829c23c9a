"""Count the tokens of each document in flat token files that have no index.

A flat file is a row of fixed-size ids with an end-of-document id after each
document.  It is read in blocks; each block is searched for the end id in one
vectorised comparison.  A document that crosses a block's edge is seen as pieces:
the number of ends before each block (a prefix sum over the blocks of the file)
gives every piece its document's number, and pieces of one number are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunecast.llm.store import stored


def token_files(spark: SparkSession, folder: str, pattern: str = "*.bin") -> DataFrame:
    """path and length in bytes of the flat files in a folder, without reading them."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
            .select("path", "length"))


def count_document_tokens(files: DataFrame, end_id: int, id_bytes: int = 2,
                          block_ids: int = 1 << 22) -> DataFrame:
    """One row per document: path, document (0, 1, … in its file), n_tokens, closed.

    ``n_tokens`` leaves out the end id.  Tokens after a file's last end id form a
    last document with ``closed`` false; empty files give no row.  Two ends in a
    row enclose an empty document, which is counted.
    """
    size = block_ids * id_bytes
    blocks = (files.where("length > 0")
              .select("path", "length", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long"))).alias("at")))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, length, at in zip(batch["path"], batch["length"], batch["at"]):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(size, length - at), at), f"<u{id_bytes}")
                ends = np.flatnonzero(ids == end_id)
                edges = np.concatenate([[-1], ends, [len(ids)]])
                yield pd.DataFrame({"path": path, "at": at, "piece": np.arange(len(ends) + 1),
                                    "n_tokens": np.diff(edges) - 1, "closed": np.arange(len(ends) + 1) < len(ends)})

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(blocks.repartition(parts, "path", "at").mapInPandas(
        scan, "path string, at long, piece long, n_tokens long, closed boolean"), "token_pieces")
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (found.where("NOT closed").select("path", "at", F.col("piece").alias("ends"))
               .withColumn("before", F.coalesce(F.sum("ends").over(before), F.lit(0))).drop("ends"))
    numbered = found.join(offsets, ["path", "at"]).withColumn("document", F.col("before") + F.col("piece"))
    # Only a block's first piece and its open last one can belong to a document
    # that other blocks hold too.
    edge = (F.col("piece") == 0) | ~F.col("closed")
    columns = ["path", "document", "n_tokens", "closed"]
    stitched = (numbered.where(edge).groupBy("path", "document")
                .agg(F.sum("n_tokens").alias("n_tokens"), F.bool_or("closed").alias("closed"))
                .where("closed OR n_tokens > 0"))
    return numbered.where(~edge).select(*columns).unionByName(stitched.select(*columns))
