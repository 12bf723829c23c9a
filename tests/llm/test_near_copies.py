"""Near copies against a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random

from tunecast.llm import near_duplicates as nd


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def test_every_near_pair_of_families_and_chains_shares_a_class(spark):
    shared, texts = prose(1, 510), []
    for i in range(60):  # all share a long passage, only neighbours are near
        own = prose(1000 + i, 90)
        texts += [shared + own, shared + own[:60] + prose(5000 + i, 30)]
    for i in range(40):  # the second is near the first and the third, which are unlike
        first, end = prose(10_000 + i, 600), prose(20_000 + i, 72)
        texts += [first, first[:582] + end[54:], first[:528] + end]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()}
    idf, cache = nd.idf_table(docs), nd._WordHashes()
    sets = [nd.shingle_hashes(" ".join(t), cache) for t in texts]
    near = [(i, j) for i in range(len(sets)) for j in range(i)
            if (i < 120) == (j < 120) and nd.similarity(sets[i], sets[j], idf) >= 0.8]
    assert len(near) >= 140
    assert [(i, j) for i, j in near if found[i] != found[j]] == []


def test_texts_of_a_large_group_are_compared_without_dividing_it(spark):
    shared, texts = prose(2, 700), []
    for i in range(60):  # unlike the first text, but each has one near copy
        own = prose(30_000 + i, 300)
        texts += [shared + own, shared + own[:270] + prose(40_000 + i, 30)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in nd.near_duplicates(docs, bands=4, rows=1, divisions=0).collect()}
    assert found == {i: i - i % 2 for i in range(120)}
