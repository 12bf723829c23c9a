"""Toxicity scores from the nearest labelled examples.

Terms are words and the beginnings of words (four to six letters).  Those that
occur far more often in toxic examples than elsewhere span the vector space; a
term weighs its inverse document frequency over all documents.  The examples
nearest to a document by exact cosine vote, weighted by similarity.

The index is inverted and cut into blocks of examples with each term's greatest
weight.  These bound the similarity that a block can hold, so blocks that cannot
reach the nearest examples found so far are skipped without changing the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EDGES = re.compile(r"^\W+|\W+$")


def word_terms(word: str) -> list[str]:
    """A word and its beginnings, the latter marked by a star."""
    word = _EDGES.sub("", word.lower())
    return [word, *(f"{word[:n]}*" for n in (4, 5, 6) if len(word) >= n)] if word else []


class _Features(dict):
    """Word → numbers of its selected terms."""

    def __init__(self, terms: dict[str, int]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = tuple(self.terms[t] for t in word_terms(word) if t in self.terms)
        return value

    def of(self, text: str | None) -> tuple[int, ...]:
        """Sorted numbers of the selected terms in a text."""
        return tuple(sorted({f for w in set((text or "").split()) for f in self[w]}))


def select_terms(examples: DataFrame, most_terms: int) -> list[str]:
    """Terms that mark toxic examples: at least three of them, and a share of
    toxic documents that lies far above the average."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update({t for w in set((text or "").split()) for t in word_terms(w)})
            for toxic, counter in seen.items():
                if counter:
                    yield pd.DataFrame({"term": list(counter), "toxic": toxic, "n": list(counter.values())})

    base = examples.agg(F.avg("toxic")).first()[0] or 0.0
    rows = (examples.select("text", "toxic").mapInPandas(count, "term string, toxic int, n long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("toxic")).alias("t"))
            .where("t >= 3")
            .withColumn("z", (F.col("t") - F.col("n") * base) / F.sqrt(F.col("n") * F.lit(max(base, 1e-9)) + 1))
            .where((F.col("t") >= 0.6 * F.col("n")) & (F.col("z") > 4))
            .orderBy(F.desc("z"), "term").limit(most_terms).collect())
    return [r.term for r in rows]


class Examples:
    """Inverted index of labelled examples, in blocks with term maxima."""

    def __init__(self, rows: list[tuple[tuple[int, ...], int, int, int]], idf: np.ndarray, block: int = 64):
        """rows: (terms, number of examples, number of toxic ones, one example's id)."""
        rows = sorted(rows)
        self.idf, self.block = idf, block
        self.count = np.array([r[1] for r in rows], "f8")
        self.toxic = np.array([r[2] for r in rows], "f8")
        self.ids = [r[3] for r in rows]
        self.prior = self.toxic.sum() / max(self.count.sum(), 1)
        plain = next((r for r in rows if not r[0]), None)
        self.without = (plain[2] + self.prior) / (plain[1] + 1) if plain else self.prior
        n_blocks = -(-len(rows) // block)
        self.most = np.zeros((len(idf), n_blocks))
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for i, (terms, *_) in enumerate(rows):
            norm = np.sqrt((idf[list(terms)] ** 2).sum()) if terms else 1
            for t in terms:
                weight, b = idf[t] / norm, i // block
                self.postings.setdefault((t, b), []).append((i, weight))
                self.most[t, b] = max(self.most[t, b], weight)

    def nearest(self, terms: tuple[int, ...], k: int) -> list[tuple[float, int]]:
        """The ``k`` most similar examples (cosine, number), best first."""
        query = self.idf[list(terms)]
        query = query / np.sqrt((query ** 2).sum())
        bounds = query @ self.most[list(terms)]
        best: list[tuple[float, int]] = []
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(best) == k and bounds[b] < -best[-1][0] - 1e-12:
                break
            found: dict[int, float] = {}
            for t, w in zip(terms, query):
                for i, x in self.postings.get((t, b), ()):
                    found[i] = found.get(i, 0.0) + w * x
            best = sorted([*best, *((-s, i) for i, s in found.items())])[:k]
        return [(-s, i) for s, i in best]

    def score(self, terms: tuple[int, ...], k: int) -> tuple[float, list[int]]:
        """Share of toxic votes, with one vote for the average, and the voters' ids."""
        if not terms:
            return float(self.without), []
        near = self.nearest(terms, k)
        weight = np.array([s ** 2 for s, _ in near])
        at = [i for _, i in near]
        votes = (weight * self.count[at]).sum()
        score = ((weight * self.toxic[at]).sum() + 0.5 * self.prior) / (votes + 0.5)
        return float(score), [self.ids[i] for i in at]


def score_toxicity(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000, most_terms: int = 2_000,
                   k: int = 15, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """One row per document: id, score (0 to 1), evidence (ids of the nearest examples).

    ``labels`` holds the rows to learn from; at most ``most_examples`` of them,
    chosen by a hash of the id, are used.  Documents without a marked term,
    empty and missing texts get the share of toxic ones among such examples.
    Repeated rows each give a row; without any label every score is 0.
    """
    spark = docs.sparkSession
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(most_examples))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = source.join(F.broadcast(chosen), "id").persist()  # at most most_examples rows
    terms = select_terms(examples, most_terms)
    numbers = spark.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, seen, n = _Features(numbers.value), Counter(), 0
        for batch in batches:
            n += len(batch)
            for text in batch["text"]:
                seen.update(features.of(text))
        yield pd.DataFrame({"term": [-1, *seen], "n": [n, *seen.values()]})

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = _Features(numbers.value)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "toxic": batch["toxic"],
                                "terms": [list(features.of(t)) for t in batch["text"]]})

    df = {r.term: r.n for r in source.select("text").mapInPandas(count, "term int, n long")
          .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    idf = np.array([np.log((1 + df.get(-1, 0)) / (1 + df.get(i, 0))) + 1 for i in range(len(terms))])
    rows = (examples.mapInPandas(vectors, "id long, toxic int, terms array<int>").groupBy("terms")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"), F.min("id").alias("id")).collect())
    examples.unpersist()
    index = spark.sparkContext.broadcast(([(tuple(r.terms), r.n, r.toxic, r.id) for r in rows], idf))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, nearest, known = _Features(numbers.value), Examples(*index.value), {}
        for batch in batches:
            found = [features.of(t) for t in batch["text"]]
            for f in set(found) - known.keys():
                known[f] = nearest.score(f, k)
            yield pd.DataFrame({"id": batch["id"], "score": [known[f][0] for f in found],
                                "evidence": [known[f][1] for f in found]})

    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInPandas(score, f"id {kind}, score double, evidence array<long>")
            .withColumnRenamed("id", id_col))
