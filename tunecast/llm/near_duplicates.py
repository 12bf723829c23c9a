"""Near-duplicate documents by improved consistent weighted sampling.

A document is its set of five-word shingles, weighted by term frequency times
inverse document frequency.  Consistent weighted samples agree between two
documents with a probability equal to their weighted Jaccard similarity; they
are grouped into bands, and documents that share a band are compared exactly.

* Document frequencies are counted over all documents, in 65,536 hash buckets.
  What every bucket holds by chance (the median) is taken off, so that shingles
  that many documents share stand out at any size of the corpus.
* Exact copies are one node.  In a band's bucket each node is compared with the
  bucket's first node, so a bucket of n texts costs n − 1 comparisons.
* Where some nodes are unlike the first one, near copies of each other can hide
  behind it.  One minus the similarity is a metric, so two nodes can only be near
  copies if their similarities to the first node are close to one another.  Near
  nodes too much like the first one to be a near copy of any unlike node are done.
  The others are compared with each other if they are few.  If they are many, they are divided by samples of
  the shingles that they do not share with it, which tell apart texts around a
  common passage, and by new samples of all their shingles, and compared again.
  The number of such divisions is fixed, and so is the number of jobs.
* Divisions can separate near copies.  So in each group that was divided, texts
  that no link joins yet are compared if they share one of their rarest shingles,
  as all near copies do; see ``missed_pairs``.
* Classes are connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunecast.llm.components import components
from tunecast.llm.keys import KEY, doc_key
from tunecast.llm.store import stored

WIDTH = 5
_BUCKET_BITS = 16
_DRAWS = 1 << 16
_NO_ID = -(1 << 63)
_FEW = 16


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(text: str, cache: dict[str, int]) -> np.ndarray:
    """Sorted 32-bit hashes of a text's five-word windows, with repeats.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, "u4")
    h = np.fromiter(map(cache.__getitem__, words), "u8", len(words))
    n = max(1, len(h) - WIDTH + 1)
    mixed = np.zeros(n, "u8")
    for k in range(min(WIDTH, len(h))):
        mixed = (mixed ^ h[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.sort((mixed >> np.uint64(32)).astype("u4"))


def idf_table(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weight of each hash bucket, from 1 (in every document) to 2 (in one)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n, cache = np.zeros(1 << _BUCKET_BITS, "i8"), 0, _WordHashes()
        for batch in batches:
            for text in batch["text"].dropna():
                buckets = shingle_hashes(text, cache) >> np.uint32(32 - _BUCKET_BITS)
                if len(buckets):
                    seen[buckets[np.flatnonzero(np.diff(buckets, prepend=buckets[0] + 1 & 0xFFFFFFFF))]] += 1
                    n += 1
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": np.append(found, -1), "n": np.append(seen[found], n)})

    rows = (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    by_bucket = np.zeros((1 << _BUCKET_BITS) + 1)
    by_bucket[rows["bucket"]] = rows["n"]
    total, counts = by_bucket[-1], by_bucket[:-1]
    chance = np.median(counts)
    df = np.clip(counts - chance - 4 * np.sqrt(chance), 1, None)
    return (1 + np.log((1 + total) / df) / np.log(1 + max(total, 1))).clip(1, 2).astype("f4")


class Sampler:
    """Draws consistent weighted samples and hashes them into band keys."""

    def __init__(self, idf: np.ndarray, bands: int, rows: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.idf, self.bands, self.rows = idf, bands, rows
        self.r = rng.gamma(2, 1, _DRAWS).astype("f4")
        self.log_c = np.log(rng.gamma(2, 1, _DRAWS)).astype("f4")
        self.beta = rng.random(_DRAWS).astype("f4")
        self.odd = (rng.integers(1, 1 << 31, bands * rows, dtype="u4") * 2 + 1).astype("u4")[:, None]

    def keys(self, shingles: np.ndarray) -> list[int]:
        """One key per band, then one per pair of neighbouring bands."""
        value, times = np.unique(shingles, return_counts=True)
        log_weight = np.log(times * self.idf[value >> np.uint32(32 - _BUCKET_BITS)]).astype("f4")
        picked = np.empty(len(self.odd), "u4")
        step = max(1, 60_000 // len(value))
        for k in range(0, len(self.odd), step):
            draw = value * self.odd[k:k + step]
            draw = ((draw ^ (draw >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
            r, beta = self.r[draw], self.beta[draw]
            rank = self.log_c[draw] - r * (np.floor(log_weight / r + beta) - beta + 1)
            picked[k:k + step] = value[rank.argmin(axis=1)]
        samples = picked.reshape(self.bands, self.rows)
        single = [xxhash.xxh64_intdigest(s.tobytes(), k) for k, s in enumerate(samples)]
        double = [xxhash.xxh64_intdigest(samples[[k, (k + 1) % self.bands]].tobytes(), self.bands + k)
                  for k in range(self.bands)]
        return [x - (1 << 63) for x in single + double]


def similarity(a: np.ndarray, b: np.ndarray, idf: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted shingle arrays."""
    va, na = np.unique(a, return_counts=True)
    vb, nb = np.unique(b, return_counts=True)
    weight = idf[va >> np.uint32(32 - _BUCKET_BITS)]
    all_a, all_b = (na * weight).sum(), (nb * idf[vb >> np.uint32(32 - _BUCKET_BITS)]).sum()
    _, ia, ib = np.intersect1d(va, vb, assume_unique=True, return_indices=True)
    shared = (np.minimum(na[ia], nb[ib]) * weight[ia]).sum()
    return float(shared / (all_a + all_b - shared))


def dividing_keys(a: np.ndarray, b: np.ndarray, turn: int, own: int = 8, whole: int = 2, rows: int = 4) -> list[int]:
    """Keys that divide texts compared with the same text ``b``: ``own`` samples of
    the shingles that only ``a`` has, and ``whole`` groups of ``rows`` samples of all."""
    odd = np.random.default_rng([17, turn]).integers(1, 1 << 31, own + whole * rows, dtype="u4") * np.uint32(2) + np.uint32(1)

    def least(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
        draw = values * factors[:, None]
        draw = (draw ^ (draw >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        return (draw ^ (draw >> np.uint32(13))).min(axis=1)

    added = np.setdiff1d(a, b)
    parts = list(least(added, odd[:own])) if len(added) else [np.uint32(0)]
    parts += list(least(np.unique(a), odd[own:]).reshape(whole, rows))
    return [xxhash.xxh64_intdigest(x.tobytes(), k if len(added) else k + own) - (1 << 63) for k, x in enumerate(parts)]


def missed_pairs(members: DataFrame, weights: DataFrame, threshold: float, reach: float) -> DataFrame:
    """(a, b, label, other_label) for texts of one group that can be near copies though
    their labels differ.

    ``members`` holds (member, node, label, alike), a text in one group with its
    similarity to the group's first text; ``weights`` holds (member, key, weight, total),
    with a key for each group and shingle and the text's whole weight.  Of two near copies
    each has less than ``1 - threshold`` of its weight in shingles that the other lacks.
    So both have their rarest common shingle among their rarest ones of that weight.
    """
    times = weights.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    whole = Window.partitionBy("member")
    earlier = whole.orderBy("n", "key").rowsBetween(Window.unboundedPreceding, -1)
    # Shingles that no other text of the group has come first in the order, but join nothing.
    before = F.col("total") - F.sum("weight").over(whole) + F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rare = stored(weights.join(times, "key").join(members, "member").withColumn("before", before)
                  .where(F.col("before") <= (1 - threshold + 1e-5) * F.col("total"))
                  .select("key", "node", "label", "alike", "total", (F.col("total") - F.col("before")).alias("rest")), "rare")
    reached = threshold / (1 + threshold) * (1 - 1e-5)
    # Paired by label first, so that texts of one class never meet each other, and only
    # where the labels' bounds leave room for a near copy.  The label with fewer texts
    # leads, as each of its texts makes a row for every partner.
    labels = rare.groupBy("key", "label").agg(
        F.count(F.lit(1)).alias("n"), F.max("rest").alias("rest"), F.min("total").alias("total"),
        F.min("alike").alias("least"), F.max("alike").alias("most"))
    unlinked = (labels.join(labels.select("key", *[F.col(c).alias(f"other_{c}") for c in labels.columns[1:]]), "key")
                .where((F.struct("n", "label") < F.struct("other_n", "other_label"))
                       & (F.least("rest", "other_rest") >= reached * (F.col("total") + F.col("other_total")))
                       & (F.greatest("least", "other_least") - F.least("most", "other_most") <= reach))
                .select("key", "label", "other_label"))
    others = rare.select("key", *[F.col(c).alias(f"other_{c}") for c in ("node", "label", "alike", "total", "rest")])
    # From the first shingle that two texts share, no more than the smaller rest can be common.
    return (rare.join(unlinked, ["key", "label"]).join(others, ["key", "other_label"])
            .where((F.abs(F.col("alike") - F.col("other_alike")) <= reach)
                   & (F.least("rest", "other_rest") >= reached * (F.col("total") + F.col("other_total"))))
            .select(F.col("node").alias("a"), F.col("other_node").alias("b"), "label", "other_label").distinct())


def near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = 12, rows: int = 4, divisions: int = 1,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, class_id, class_size, keep, and its ``doc_key``.

    ``class_id`` is the least id of the class and ``keep`` marks one document of
    it, that with this id.  A missing text is a class of its own, with class_id
    its id; texts without a word are copies of one another only if equal.  Rows
    that repeat the id each give a row; only one of equal rows is kept.
    """
    spark = docs.sparkSession
    idf = spark.sparkContext.broadcast(idf_table(docs, text_col))
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                         F.col(text_col).alias("text"), doc_key(id_col, text_col).alias(KEY))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler, cache = Sampler(idf.value, bands, rows), _WordHashes()
        for batch in batches:
            keys = []
            for text in batch["text"]:
                shingles = shingle_hashes(text or "", cache)
                keys.append(sampler.keys(shingles) if len(shingles) else [])
            yield pd.DataFrame({"id": batch["id"], KEY: batch[KEY], "keys": keys, "node": [
                None if t is None else hashlib.md5(t.encode()).digest() for t in batch["text"]]})

    signed = stored(source.mapInPandas(sign, f"id long, {KEY} long, keys array<long>, node binary")
                    .withColumn("row", F.monotonically_increasing_id()), "signatures")
    nodes = (signed.where("node IS NOT NULL").groupBy("node")
             .agg(F.min("id").alias("first"), F.min_by("row", F.struct("id", "row")).alias("row"),
                  F.count(F.lit(1)).alias("copies"), F.any_value("keys").alias("keys")))
    nodes = stored(nodes, "texts")

    def first_of_buckets(members: DataFrame) -> DataFrame:
        """Each node (a) with the first nodes (b) of its buckets."""
        head = F.struct("first", "node")
        leaders = (members.groupBy("key").agg(F.min(head).alias("leader"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("key", "leader"))
        return stored(members.join(leaders, "key").where("node <> leader.node")
                      .select(head.alias("a"), F.col("leader").alias("b")).distinct(), "pairs")

    pairs = first_of_buckets(nodes.select("node", "first", F.explode("keys").alias("key")))
    wanted = pairs.select("a.*").union(pairs.select("b.*")).distinct()

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = _WordHashes()
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"],
                                "shingles": [shingle_hashes(t, cache).tobytes() for t in batch["text"]]})

    # Joined on id and text digest, so that copies of one text do not meet in a task.
    # The wanted texts grow with the corpus, so they are never broadcast.
    texts = (source.withColumn("node", F.unhex(F.md5(F.encode("text", "UTF-8")))).withColumnRenamed("id", "first")
             .join(wanted.hint("merge"), ["first", "node"]).select("node", "text"))
    sets = stored(texts.mapInPandas(shingle, "node binary, shingles binary")
                  .dropDuplicates(["node"]), "shingles")

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 100):
                part, value, weight = batch[k:k + 100], [], []
                for shingles in part["shingles"]:
                    found, times = np.unique(np.frombuffer(shingles, "u4"), return_counts=True)
                    value.append(found.astype("i8"))
                    weight.append((times * idf.value[found >> np.uint32(32 - _BUCKET_BITS)]).astype("f8"))
                n = [len(v) for v in value]
                yield pd.DataFrame({"member": np.repeat(part["member"], n), "group": np.repeat(part["group"], n),
                                    "shingle": np.concatenate(value), "weight": np.concatenate(weight),
                                    "total": np.repeat([w.sum() for w in weight], n)})

    def with_shingles(pairs: DataFrame) -> DataFrame:
        return (pairs.select(F.col("a.first").alias("first"), F.col("a.node").alias("a"), F.col("b.node").alias("b"))
                .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b"))

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(np.frombuffer(x, "u4"), np.frombuffer(y, "u4"), idf.value)
                          for x, y in zip(a, b)], dtype=float)

    @F.pandas_udf("array<long>")
    def divided(a: pd.Series, b: pd.Series, turn: pd.Series) -> pd.Series:
        return pd.Series([dividing_keys(np.frombuffer(x, "u4"), np.frombuffer(y, "u4"), t)
                          for x, y, t in zip(a, b, turn)], dtype=object)

    links = spark.createDataFrame([], "a binary, b binary")
    near, reach = F.col("alike") >= threshold, 1 - threshold + 1e-6
    for turn in range(divisions + 1):
        compared = stored(with_shingles(pairs).select("first", "a", "b", alike("sa", "sb").alias("alike")), "compared")
        links = links.union(compared.where(near).select("a", "b"))
        # Every turn leaves out the first nodes, which are compared with all others.
        unlike = compared.where(~near).groupBy("b").agg(F.max("alike").alias("closest"))
        open_ones = stored(compared.join(unlike, "b").where(~near | (F.col("alike") <= F.col("closest") + reach))
                           .drop("closest"), "open")
        sizes = open_ones.groupBy("b").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        again = open_ones.join(sizes, "b").select(F.struct("first", F.col("a").alias("node")).alias("a"),
                                                  F.struct(F.col("b").alias("node")).alias("b"), "alike", "n")
        few = again.where(F.col("n") <= _FEW).select("a", "b", "alike")
        each = (few.join(few.select("b", F.col("a").alias("other"), F.col("alike").alias("other_alike")), "b")
                .where((F.col("a.node") < F.col("other.node")) & (F.least("alike", "other_alike") < threshold)
                       & (F.abs(F.col("alike") - F.col("other_alike")) <= reach))
                .select("a", F.col("other").alias("b")).distinct())
        links = links.union(stored(with_shingles(each).where(alike("sa", "sb") >= threshold).select("a", "b"), "near"))
        if not turn:  # later groups are parts of these
            large = again.where(F.col("n") > _FEW).select(F.col("b.node").alias("b"), F.col("a.node").alias("node"), "alike")
        if turn == divisions:
            break
        many = with_shingles(again.where(F.col("n") > _FEW))
        # Written, as the buckets are read twice: for their first nodes and for all others.
        pairs = first_of_buckets(stored(
            many.select("first", F.col("a").alias("node"), "b", F.explode(divided("sa", "sb", F.lit(turn))).alias("k"))
            .select("first", "node", F.xxhash64("b", "k").alias("key")), "divided"))
    linked = components(links)
    members = large.join(linked, "node", "left").select(
        F.xxhash64("b", "node").alias("member"), "b", "node", F.coalesce("label", "node").alias("label"), "alike")
    mixed = members.groupBy("b").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least <> most")
    members = stored(members.join(mixed.select("b"), "b", "left_semi"), "members")
    weights = stored(members.join(sets, "node").select("member", F.xxhash64("b").alias("group"), "shingles")
                     .mapInPandas(weigh, "member long, group long, shingle long, weight double, total double")
                     .select("member", F.xxhash64("group", "shingle").alias("key"), "weight", "total"), "weights")
    missed = stored(missed_pairs(members.drop("b"), weights, threshold, reach), "missed")
    joined = (missed.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
              .where(alike("sa", "sb") >= threshold))
    merged = components(joined.select(F.col("label").alias("a"), F.col("other_label").alias("b")))
    labelled = (nodes.drop("keys").join(linked, "node", "left").withColumn("label", F.coalesce("label", "node"))
                .join(merged.select(F.col("node").alias("label"), F.col("label").alias("root")), "label", "left")
                .withColumn("label", F.coalesce("root", "label")))
    sizes = labelled.groupBy("label").agg(F.min("first").alias("class_id"), F.sum("copies").alias("class_size"),
                                          F.min_by("row", F.struct("first", "node")).alias("kept_row"))
    classes = labelled.join(sizes, "label").select("node", "class_id", "class_size", "kept_row")
    real = F.when(F.col("class_id") != _NO_ID, F.col("class_id"))
    return (signed.select("id", "node", "row", KEY).join(classes, "node", "left")
            .withColumn("class_id", F.coalesce("class_id", "id"))
            .select(F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_col), real.alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size"),
                    (F.col("node").isNull() | (F.col("row") == F.col("kept_row"))).alias("keep"), KEY))
