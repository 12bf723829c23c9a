"""Runs: stretches of words that repeat with a fixed period, in linear time.

Every run has a root that is the longest Lyndon word at its position, in the order
of the words or in the reverse order.  So each position gives two candidate roots;
suffix trees of the text and of its reversal tell how far a root's period reaches
to the right and to the left.

Only stretches that can hold a run go into the trees: a run of exponent e has each
of its words at least floor(e) times, so rarer words cut the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.llm.suffix_tree import SuffixTree
from tunecast.llm.text_encoder import slices


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each position the next one with a smaller rank (the length if none has)."""
    ranks, out, stack = rank.tolist(), [len(rank)] * len(rank), []
    for i, r in enumerate(ranks):
        while stack and ranks[stack[-1]] > r:
            out[stack.pop()] = i
        stack.append(i)
    return np.array(out)


def find_runs(parts: list[np.ndarray], exponent: int, least: int) -> np.ndarray:
    """Rows (part, start, end, period) of the runs in ``parts``, arrays of numbers ≥ 0."""
    marks = len(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    text = np.concatenate([np.append(p + marks, k) for k, p in enumerate(parts)])
    forward = SuffixTree(text.tolist(), marks)
    # The reversed parts have their marks at the end as well.
    backward = SuffixTree(np.append(text[:-1][::-1], text[-1]).tolist(), marks)
    at = np.flatnonzero(text >= marks)
    found = []
    for rank in (forward.rank, forward.reversed_rank()):
        root, after = at, next_smaller(rank)[at]
        period = after - root
        right = forward.shared(root, after)
        left = np.zeros(len(root), "i8")
        # Position i of the text is position size − 2 − i of the reversal.
        inner = np.flatnonzero(root > 0)
        mirror = len(text) - 2
        left[inner] = backward.shared(mirror - (root[inner] - 1), mirror - (after[inner] - 1))
        start, end = root - left, after + right
        keep = end - start >= np.maximum(least, exponent * period)
        found.append(np.stack([start, end, period], axis=1)[keep])
    runs = np.unique(np.concatenate(found), axis=0)
    part = np.searchsorted(ends, runs[:, 0])
    first = np.append(0, ends[:-1] + 1)[part]
    return np.column_stack([part, runs[:, 0] - first, runs[:, 1] - first, runs[:, 2]])


def stretches(words: np.ndarray, text: np.ndarray, exponent: int, least: int) -> list[tuple[int, int]]:
    """Bounds of the stretches that can hold a run; ``text`` numbers the text of each word."""
    at, group = np.arange(len(words)), text.astype("i8")
    while True:
        _, which, n = np.unique(group * (words.max(initial=0) + 1) + words[at], return_inverse=True, return_counts=True)
        keep = n[which] >= exponent
        at, group = at[keep], group[keep]
        if not len(at):
            return []
        cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(group) != 0)) + 1
        starts, ends = np.append(0, cut), np.append(cut, len(at))
        long = ends - starts >= least
        sizes = (ends - starts)[long]
        if long.all() and keep.all():
            return list(zip(at[starts].tolist(), (at[ends - 1] + 1).tolist()))
        inside = np.repeat(long, ends - starts)
        at, group = at[inside], np.repeat(np.arange(len(sizes)), sizes)


def periodic_runs(docs: DataFrame, exponent: int = 4, least: int = 6,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, runs (array of start, length, period), collapsed text.

    Words are runs of other characters than ASCII white space, numbered from 0.  A
    run is a stretch of at least ``least`` words and ``exponent`` periods that cannot
    be extended.  The collapsed text holds one period of each run: words that some
    run repeats are left out, the others are joined by single spaces.  A missing or
    empty text has no runs and collapses to an empty one; rows that repeat each give
    a row; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            split = [bytes(t).split() if t is not None else [] for t in batch["text"]]
            sizes = [len(w) for w in split]
            numbers: dict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            words = np.fromiter((numbers[w] for ws in split for w in ws), "i8", sum(sizes))
            text = np.repeat(np.arange(len(split)), sizes)
            first = np.cumsum([0, *sizes])
            runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
            bounds = stretches(words, text, exponent, least)
            if bounds:
                kinds, inverse = np.unique(np.concatenate([words[a:b] for a, b in bounds]), return_inverse=True)
                cuts = np.cumsum([b - a for a, b in bounds])[:-1]
                for part, start, end, period in find_runs(np.split(inverse, cuts), exponent, least).tolist():
                    at = bounds[part][0]
                    runs[text[at]].append((at - int(first[text[at]]) + start, end - start, period))
            collapsed = []
            for ws, rs in zip(split, runs):
                rs.sort(key=lambda r: (r[0], r[2]))
                if rs:
                    kept = np.ones(len(ws), bool)
                    for start, length, period in rs:
                        kept[start + period:start + length] = False
                    ws = [ws[i] for i in np.flatnonzero(kept)]
                collapsed.append(b" ".join(ws).decode())
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "collapsed": collapsed, "runs": [
                [dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs]})

    kind = source.schema["id"].dataType.simpleString()
    out = source.mapInPandas(run, f"id {kind}, collapsed string, "
                                  "runs array<struct<start: long, length: long, period: long>>")
    return out.withColumnRenamed("id", id_col)


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the one with most periods
    (of equal ones the first, nulls without a run), and digests of all runs and of
    the collapsed text."""
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("most", most)
            .select(*[c for c in found.columns if c not in ("runs", "collapsed")],
                    F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256")))
