"""Licence notices inside longer sentences, against a comparison of every window."""

from __future__ import annotations

import random
import re

from tunecast.llm.licence_scan import scan_licences
from tunecast.llm.licence_templates import TEMPLATES

SCHEMA = "doc_id long, text string, t string, pairs int"


def pairs(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def licences_by_all_windows(text: str, threshold: float = 0.85) -> tuple[set[str], set[str]]:
    """Licences of the templates that are the most similar ones to some window: of
    the windows like a template of their own length, and of all windows."""
    like_own, found, own = set(), set(), pairs(text)
    templates = [(licence, set(pairs(body)), len(pairs(body))) for licence, _, body in TEMPLATES]
    for _, _, n in templates:
        for i in range(max(1, len(own) - n + 1)):
            window = set(own[i:i + n])
            dice = [2 * len(window & t) / (len(window) + len(t)) for _, t, _ in templates]
            if max(dice) >= threshold:
                licence = templates[dice.index(max(dice))][0]
                found.add(licence)
                if any(d >= threshold and length == n for d, (_, _, length) in zip(dice, templates)):
                    like_own.add(licence)
    return like_own, found


def test_notices_inside_sentences(spark):
    texts = ["This project is licensed under the MIT License.",
             "Copyright 2024 Jane Doe. Released under the MIT License.",
             "The MIT Press has a license to print money.", None, "", "MIT", "the mit license"]
    rows = scan_licences(spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {(r.doc_id, r.licence, r.dice, r.segments) for r in rows} == {(0, "MIT", 1.0, 1), (1, "MIT", 1.0, 1)}
    assert scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_finds_what_a_comparison_of_every_window_finds(spark):
    rng, texts = random.Random(5), []
    vocabulary = sorted({w for _, _, body in TEMPLATES for w in re.findall(r"[^\W_]+", body)}) + ["song", "river"] * 20
    for k in range(90):
        words = re.findall(r"[^\W_]+", TEMPLATES[k % len(TEMPLATES)][2])
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = "changed"
        around = [rng.choices(vocabulary, k=rng.randint(3, 40)) for _ in range(2)]
        texts.append(" ".join(around[0] + words + around[1]))
    rows = scan_licences(spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    n_found = 0
    for i, text in enumerate(texts):
        found = {r.licence for r in rows if r.doc_id == i}
        like_own, like_any = licences_by_all_windows(text)
        assert like_own <= found <= like_any
        n_found += bool(found)
    assert 30 < n_found < 90
