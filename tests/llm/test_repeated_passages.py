"""Repeated byte strings against a table of all strings, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tunecast.llm import repeated_passages as rp


def without_repeats(texts: list[str | None], length: int) -> list[tuple[int, bytes]]:
    """Number of removed spans and kept bytes of each text."""
    data = [(t or "").encode() for t in texts]
    times = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    out = []
    for b in data:
        covered = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if times[b[i:i + length]] > 1:
                covered[i:i + length] = b"\x01" * length
        out.append((sum(covered[i] and not (i and covered[i - 1]) for i in range(len(b))),
                    bytes(x for x, c in zip(b, covered) if not c)))
    return out


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)

    def prose(n: int) -> str:
        return "".join(rng.choices("abcdefgh é漢 ", k=n))

    passages, out = [prose(n) for n in (130, 399, 500, 900)], [None, "", "short", "x" * 1000, "ab" * 300]
    for _ in range(60):
        out.append(prose(rng.randint(0, 300)).join(rng.choices(passages, k=rng.randint(0, 3))) + prose(rng.randint(0, 500)))
    copy = prose(1500)
    return out + [copy, copy, copy[:700] + "!" + copy[700:], copy[5:], out[8]]


@pytest.mark.parametrize("few", [4096, 2])
def test_removed_bytes_equal_a_table_of_all_strings(spark, texts, monkeypatch, few):
    monkeypatch.setattr(rp, "_FEW", few)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, digit int")
    got = {r.doc_id: (len(r.spans), bytes(r.kept)) for r in rp.remove_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == without_repeats(texts, 400)


def test_repeated_rows_and_empty_tables(spark):
    row = (None, "".join(random.Random(1).choices("abcdefgh", k=450)))
    docs = spark.createDataFrame([row, row], "doc_id long, text string")
    assert [(r.n_bytes, r.n_removed, r.n_spans) for r in rp.summarise_removal(rp.remove_repeats(docs)).collect()] == [(450, 450, 1)] * 2
    assert rp.remove_repeats(docs.limit(1)).first().spans == []
    assert rp.remove_repeats(docs.limit(0)).count() == 0


def test_long_texts_in_pieces(monkeypatch):
    text = bytes(random.Random(2).choices(b"abcdefgh", k=3000))
    first_digit = {i: d for a, b, d, _ in rp.ranges(text, 400) for i in range(a, b + 1)}
    monkeypatch.setattr(rp, "_PIECE", 150)
    pieces = [(i, d) for a, b, d, _ in rp.ranges(text, 400) for i in range(a, b + 1)]
    assert pieces == sorted(first_digit.items()) and len(pieces) == 2601
