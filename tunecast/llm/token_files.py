"""Token ids in compressed binary files, and back.

A file holds blocks of up to 65,536 ids.  A block is transposed into planes (all
lowest bytes, all second bytes, … or the same by bits), and each plane is
compressed with zstandard on its own, since high planes are nearly constant.
The end of the file holds the chunk index (offset and plane sizes of each block)
and the documents with their numbers of ids; its last 8 bytes are the index's size.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunecast.llm.store import stored
from tunecast.llm.text_encoder import TextEncoder, slices
from tunecast.session import run_dir

BLOCK = 1 << 16


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Planes of a block of ids, lowest first."""
    by_byte = ids.astype("<u4").view("u1").reshape(-1, 4)
    if not bits:
        return [by_byte[:, k].tobytes() for k in range(4)]
    return [row.tobytes() for row in np.packbits(np.unpackbits(by_byte, axis=1, bitorder="little").T, axis=1)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """Ids of a block, from byte planes (4) or bit planes (32)."""
    rows = np.stack([np.frombuffer(p, "u1") for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def write_file(path: str, docs: Iterator[tuple[object, np.ndarray]], bits: bool = False) -> tuple[int, int]:
    """Write documents' (id, ids) in order; returns their number and that of all ids.

    The file appears under its name only when it is complete, so a task that is
    run again after a lost executor replaces it by the same file.
    """
    store, name = fs.FileSystem.from_uri(path)
    partial = f"{name}.{TaskContext.get().taskAttemptId() if TaskContext.get() else 0}.partial"
    store.create_dir(name.rsplit("/", 1)[0], recursive=True)
    press, index, names, counts = zstandard.ZstdCompressor(level=3), [], [], []
    waiting, n_waiting, at = [], 0, 0

    with store.open_output_stream(partial) as out:
        def put(block: np.ndarray) -> int:
            planes = [press.compress(p) for p in to_planes(block, bits)]
            index.append([at, len(block), [len(p) for p in planes]])
            return out.write(b"".join(planes)) or sum(map(len, planes))

        for name_of, ids in docs:
            names.append(name_of)
            counts.append(len(ids))
            waiting.append(ids)
            n_waiting += len(ids)
            if n_waiting >= BLOCK:
                ready = np.concatenate(waiting)
                full = len(ready) // BLOCK * BLOCK
                for k in range(0, full, BLOCK):
                    at += put(ready[k:k + BLOCK])
                waiting, n_waiting = [ready[full:]], len(ready) - full
        if n_waiting:
            at += put(np.concatenate(waiting))
        tail = press.compress(json.dumps({"blocks": index, "docs": names, "counts": counts}).encode())
        out.write(tail + len(tail).to_bytes(8, "little"))
    store.move(partial, name)
    return len(names), sum(counts)


def read_file(path: str) -> Iterator[tuple[object, np.ndarray]]:
    """The (id, ids) of a file's documents, block by block."""
    store, name = fs.FileSystem.from_uri(path)
    open_up = zstandard.ZstdDecompressor()
    with store.open_input_file(name) as file:
        size = file.size()
        n_tail = int.from_bytes(file.read_at(8, size - 8), "little")
        index = json.loads(open_up.decompress(file.read_at(n_tail, size - 8 - n_tail)))
        blocks = iter(index["blocks"])
        left = np.empty(0, "<u4")
        for doc, n in zip(index["docs"], index["counts"]):
            parts, missing = [], n
            while missing > len(left):
                parts.append(left)
                missing -= len(left)
                at, n_ids, sizes = next(blocks)
                raw, ends = file.read_at(sum(sizes), at), np.cumsum([0, *sizes])
                left = from_planes([open_up.decompress(raw[a:b]) for a, b in zip(ends, ends[1:])], n_ids)
            parts.append(left[:missing])
            left = left[missing:]
            yield doc, np.concatenate(parts)


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int | None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and ids (binary, little-endian, 2 or 4 bytes each), with ``end_id`` appended."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer)
        end = b"" if end_id is None else np.array([end_id], encoder.dtype).tobytes()
        for batch in slices(batches):
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "width": int(encoder.dtype[-1]),
                                "ids": [i + end for i in encoder.encode(batch["text"].fillna("").tolist())]})

    return source.mapInPandas(run, f"id {source.schema['id'].dataType.simpleString()}, width int, ids binary")


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, bits: bool = False,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents in ascending id order; one row per file: part, path, docs, tokens.

    Missing texts count as empty and missing ids come first; rows that repeat
    are each written.  Files lie in a fresh folder under the shared one.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "token_files")
    encoded = stored(encode_documents(docs, tokenizer, end_id, id_col, text_col), "token_ids")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}.ids"
        rows = ((None if pd.isna(i) else int(i), np.frombuffer(ids, f"<u{w}"))
                for b in batches for i, w, ids in zip(b["id"], b["width"], b["ids"]))
        first = next(rows, None)
        if first is not None:
            n_docs, n_tokens = write_file(path, (r for group in ([first], rows) for r in group), bits)
            yield pd.DataFrame({"part": [part], "path": [path], "docs": [n_docs], "tokens": [n_tokens]})

    ordered = encoded.repartitionByRange(parts, "id").sortWithinPartitions("id", "ids")
    return stored(ordered.mapInPandas(run, "part int, path string, docs long, tokens long"), "token_manifest")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    # One row per file, so the single-partition window stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["base"]):
                rows = []
                for doc, ids in read_file(path):
                    rows.append((doc, base, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    base += len(ids)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype(
                    {"doc_id": "Int64"})

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, "part").mapInPandas(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
