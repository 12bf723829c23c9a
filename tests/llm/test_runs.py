"""Runs of words against a search of every period, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tunecast.llm.periodic_runs import find_runs, periodic_runs, stretches, summarise_runs


def search(words: list, exponent: int, least: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs, by trying every period at every place."""
    found = {}
    for p in range(1, len(words) // exponent + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, exponent * p) and j > i:
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def repetitive(rng: random.Random, size: int) -> list[int]:
    words: list[int] = []
    while len(words) < size:
        words += rng.choices(range(3), k=rng.randint(1, 4)) * rng.choice([1, 1, 3, 5])
    return words


@pytest.mark.parametrize("exponent, least", [(2, 2), (3, 2), (4, 6)])
def test_runs_equal_a_search_of_all_periods(exponent, least):
    rng = random.Random(exponent)
    for _ in range(200):
        parts = [np.array(repetitive(rng, rng.randint(1, 40))) for _ in range(rng.randint(1, 4))]
        want = [(k, *r) for k, p in enumerate(parts) for r in search(p.tolist(), exponent, least)]
        assert sorted(map(tuple, find_runs(parts, exponent, least).tolist())) == want
        text = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        first = np.cumsum([0] + [len(p) for p in parts])
        for k, start, end, _ in want:  # no run is cut
            assert any(a <= first[k] + start and first[k] + end <= b
                       for a, b in stretches(np.concatenate(parts), text, exponent, least))


def test_missing_empty_and_repeated_texts(spark):
    texts = [None, "", " \t\n", "a b " * 4 + "c", "a b " * 4 + "c", "x x " * 6, "no runs here"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in summarise_runs(periodic_runs(docs)).collect()}
    assert [got[i].n_runs for i in range(len(texts))] == [0, 0, 0, 1, 1, 1, 0]
    assert got[0][1:] == got[1][1:] == got[2][1:] and got[0].start is None and got[0].runs_sha256
    assert got[3][1:] == got[4][1:] and got[3][2:6] == (0, 8, 2, 4000)
    assert got[5][2:6] == (0, 6, 1, 6000)
    collapsed = {r.doc_id: r.collapsed for r in periodic_runs(docs).collect()}
    assert collapsed[3] == "a b c" and collapsed[0] == "" and collapsed[6] == "no runs here"
    assert periodic_runs(docs.limit(0)).count() == 0
