"""Passages that stand more than once in the texts, found by sorting their suffixes.

Two equal strings of ``length`` bytes are the starts of two suffixes that agree that
far, so suffixes are sorted only up to ``length`` bytes, digit by digit:

1. The first digit of a suffix is the least of the 100-byte strings in its first
   ``length`` bytes.  Neighbouring suffixes mostly share it, so they travel as one
   range.  A digit that occurs once ends here: its suffixes have no equal.
2. The next digit is all that the suffixes of a range span.  Where all ranges below
   a first digit are equal, each of their suffixes has an equal, and they are done.
3. The others lie at the edges of passages.  One of each kind of equal ranges is cut
   into single suffixes, which are grouped by all ``length`` bytes: within a task
   where a first digit has few ranges, else by a shuffle that splits them.

The groups of two or more are exactly the repeated strings.  Digits are 64-bit
hashes, compared only below equal digits before them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.llm.keys import KEY, doc_key
from tunecast.llm.store import stored

_DIGIT = 100
_PIECE = 1 << 21
_SALTS = 8
# Most kinds of ranges of one digit that a task compares by itself.
_FEW = 4096


def _signed(value: int) -> int:
    return value - (1 << 63)


def gram_order(text: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the 16 bytes from each position on (fewer positions at the end)."""
    table = np.random.default_rng(5).integers(1, 1 << 32, 256, dtype="u4")
    h = table[text]
    for step, factor in ((1, 0x9E3779B1), (2, 0x85EBCA77), (4, 0xC2B2AE3D), (8, 0x27D4EB2F)):
        h = h[:-step] * np.uint32(factor) + h[step:]
        h ^= h >> np.uint32(15)
    return h


def least_positions(order: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values the position of the first least one."""
    n = len(order)
    packed = np.full(-(-n // width) * width, np.iinfo("u8").max)
    packed[:n] = order.astype("u8") << np.uint64(32) | np.arange(n, dtype="u8")
    blocks = packed.reshape(-1, width)
    until = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(since[:n - width + 1], until[width - 1:n]) & np.uint64(0xFFFFFFFF)).astype("i8")


def ranges(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(first suffix, last suffix, first digit, next digit) of all ranges of suffixes
    that have ``length`` bytes.  Long texts are taken in pieces."""
    for base in range(0, len(text) - length + 1, _PIECE):
        piece = text[base:base + _PIECE + length - 1]
        order = gram_order(np.frombuffer(piece, "u1"))[:len(piece) - _DIGIT + 1]
        at = least_positions(order, length - _DIGIT + 1)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        for first, last, digit in zip(starts.tolist(), np.append(starts[1:] - 1, len(at) - 1).tolist(), at[starts].tolist()):
            yield (base + first, base + last, _signed(xxhash.xxh3_64_intdigest(piece[digit:digit + _DIGIT])),
                   _signed(xxhash.xxh3_64_intdigest(piece[first:last + length], digit - first)))


def _salt(*names: str) -> Column:
    """One of the salts that deal out rows which share a key."""
    return F.pmod(F.xxhash64(*names), F.lit(_SALTS)).cast("int").alias("salt")


def _every_salt() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")


def _repeated_here(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """First and last repeated suffix of ranges that come sorted by their digit."""
    rows = ((d, w, n, t) for b in batches for d, w, n, t in zip(b["digit"], b["whole"], b["n"], b["span"]))
    found = []
    for digit, group in groupby(rows, key=itemgetter(0)):
        members = [(whole, n, [xxhash.xxh3_64_intdigest(span[i:i + length]) for i in range(len(span) - length + 1)])
                   for _, whole, n, span in group]
        times: Counter[int] = Counter()
        for _, n, suffixes in members:
            times.update(suffixes)
            if n > 1:
                times.update(suffixes)
        for whole, _, suffixes in members:
            equal = [i for i, s in enumerate(suffixes) if times[s] > 1]
            if equal:
                found.append((digit, whole, equal[0], equal[-1]))
        if len(found) > 10_000:
            yield pd.DataFrame(found, columns=["digit", "whole", "a", "b"])
            found = []
    if found:
        yield pd.DataFrame(found, columns=["digit", "whole", "a", "b"])


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc_key, spans) of texts with repeated strings, from ``docs`` of doc_key and
    text as bytes; the spans (start, end) may overlap."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.iloc[k:k + 256]
                rows = [(key, *r) for key, text in zip(part[KEY], part["text"]) for r in ranges(text, length)]
                if rows:
                    yield pd.DataFrame(rows, columns=[KEY, "first", "last", "digit", "whole"])

    every = stored(docs.mapInPandas(cut, f"{KEY} long, first long, last long, digit long, whole long"), "ranges")
    # A digit may be in a large part of all texts, so its ranges are dealt out by salts.
    again = (every.groupBy("digit").agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
             .where("n > 1").select("digit", "mixed", _every_salt()))
    shared = stored(every.select("*", _salt(KEY, "first")).join(again, ["digit", "salt"]).drop("salt"), "repeated_digits")

    kinds = (shared.where("mixed").groupBy("digit", "whole")
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(KEY, "first", "last")).alias("at")))
    wanted = kinds.groupBy(F.col("at")[KEY].alias(KEY)).agg(
        F.collect_list(F.struct("digit", "whole", "n", "at.first", "at.last")).alias("r"))
    spans = stored(docs.dropDuplicates([KEY]).join(wanted, KEY).select("text", F.explode("r").alias("r"))
                   .select("r.digit", "r.whole", "r.n", F.expr(
                       f"substring(text, int(r.first + 1), int(r.last - r.first + {length}))").alias("span")), "edges")

    # What a task compares by itself is bounded; digits with more kinds of ranges are
    # cut into single suffixes that a shuffle groups.
    large = spans.groupBy("digit").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > _FEW)
    sized = spans.select("*", _salt("whole")).join(large.select("digit", "kinds", _every_salt()), ["digit", "salt"], "left")
    few = (sized.where("kinds IS NULL").select("digit", "whole", "n", "span")
           .repartition("digit").sortWithinPartitions("digit")
           .mapInPandas(lambda b: _repeated_here(b, length), "digit long, whole long, a int, b int"))
    single = stored(sized.where("kinds IS NOT NULL").select("digit", "whole", "n", "span", F.explode(
        F.sequence(F.lit(0), F.length("span") - length)).alias("i"))
        .select("digit", "whole", "n", "i", F.xxhash64(F.substring("span", F.col("i") + 1, F.lit(length))).alias("suffix")),
        "suffixes")
    twice = (single.groupBy("digit", "suffix").agg(F.sum("n").alias("times")).where("times > 1")
             .select("digit", "suffix", _every_salt()))
    dealt = (single.select("*", _salt("whole")).join(twice, ["digit", "suffix", "salt"])
             .groupBy("digit", "whole").agg(F.min("i").alias("a"), F.max("i").alias("b")))

    # The repeated suffixes of a range start less than ``length`` bytes apart, so
    # together they cover all bytes from the first one to the end of the last one.
    edges = stored(few.union(dealt), "repeated_edges")
    by_edge = (shared.where("mixed").select("*", _salt(KEY, "first"))
               .join(edges.select("*", _every_salt()), ["digit", "whole", "salt"])
               .select(KEY, (F.col("first") + F.col("a")).alias("start"), (F.col("first") + F.col("b") + length).alias("end")))
    whole = shared.where("NOT mixed").select(KEY, F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    return whole.union(by_edge).groupBy(KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_bytes, spans removed (array of start, end), kept bytes.

    Removed is every byte covered by a string of ``length`` bytes that also starts
    anywhere else, in the same text or another one; copies are removed as well as
    originals.  The bytes are those of the text in UTF-8, so a cut can lie within a
    character.  A missing text counts as empty; repeated rows are copies of each
    other; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
                         doc_key(id_col, text_col).alias(KEY))
    found = repeated_spans(source.select(KEY, "text"), length)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                merged: list[list[int]] = []
                for span in sorted((s["start"], s["end"]) for s in spans) if spans is not None else ():
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    else:
                        merged.append(list(span))
                edges = [0, *(x for span in merged for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in merged])
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "n_bytes": batch["text"].map(len), "spans": removed, "kept": kept})

    kind = source.schema["id"].dataType.simpleString()
    out = source.join(found, KEY, "left").select("id", "text", "spans").mapInPandas(
        remove, f"id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return out.withColumnRenamed("id", id_col)


def summarise_removal(cleaned: DataFrame) -> DataFrame:
    """Sizes and number of the removed spans, and a digest of the kept bytes."""
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select(*[c for c in cleaned.columns if c not in ("spans", "kept")], size.alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
