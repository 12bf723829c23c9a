"""Distances between sources against whole-number arithmetic over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tunecast.llm.source_divergence import compare_sources

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def over_all_terms(rows: list[tuple], most_terms: int) -> list[tuple]:
    out = []
    for lang in {r[0] or "" for r in rows}:
        held, by_source = Counter(), defaultdict(Counter)
        for _, source, text in (r for r in rows if (r[0] or "") == lang):
            words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in TERM.findall(text or "")]
            held.update(set(words))
            by_source[source or ""].update(words)
        kept = [w for w, n in held.items() if n >= 3]

        def shares(n: Counter) -> dict[str, int]:
            return {w: 1 + 10**9 * (n[w] + 1) // (sum(n[k] for k in kept) + len(kept)) for w in kept}

        p, whole = {s: shares(n) for s, n in by_source.items()}, shares(sum(by_source.values(), Counter()))
        for s in p:
            pairs = [(-sum((p[s][w] - p[o][w])**2 // p[o][w] for w in kept), o) for o in p if o != s]
            typical = [(-((p[s][w] - whole[w])**2 // whole[w]), w) for w in kept if by_source[s][w] and p[s][w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(typical)[:most_terms])):
                out += [(lang, s, part, item, -v, i) for i, (v, item) in enumerate(items, 1)]
    return sorted(out)


def test_values_and_ranks(spark):
    rng = random.Random(2)
    words = ["Das", "das", "Ärger", "ärger", "über-all", "x1y", "漢字", "b\x00c", *"efghijkl"]
    rows = [(rng.choice(["de", "en", "", None]), rng.choice(["a", "b", "c", None]),
             rng.choice([None, "", " ".join(rng.choices(words, k=rng.randint(1, 9)))])) for _ in range(150)]
    rows += rows[:5] + [("fr", "a", "each word once"), ("fr", "b", None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n int, term string")
    assert sorted(map(tuple, compare_sources(docs, most_terms=4).collect())) == over_all_terms(rows, 4)


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
