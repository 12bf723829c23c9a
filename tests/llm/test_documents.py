"""Text operators on small documents made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tunecast.llm import near_duplicates as nd
from tunecast.llm.decontaminate import find_leaks
from tunecast.llm.licence_scan import scan_licences
from tunecast.llm.line_dedup import drop_repeated_lines
from tunecast.llm.main_text import main_text
from tunecast.llm.quality_rules import quality_verdicts
from tunecast.llm.toxicity import Examples, score_toxicity

SCHEMA = "doc_id long, text string, text_id string, keys long"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)


def repeated_words(words: list[str]) -> int:
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)})


def test_quality_counts_equal_a_plain_count(spark):
    clean = " ".join(prose(1, 60))
    texts = [clean, None, "", " \n\t ", "a b c d e a b c d e f a b c d e", "x x x x x x x x", f"{clean}\n{clean}",
             "#tag *b* one\none\none\ntwo", " ".join(w + "###" for w in prose(2, 40))]
    rows = {r.doc_id: r for r in quality_verdicts(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.split()]
        r = rows[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == repeated_words(words)
        assert r.base_failed == (len(words) < 10 or 100 * repeated_words(words) > 20 * len(words))
    assert [i for i, r in rows.items() if r.kept] == [0]
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_licence_lines_and_variants(spark):
    body = " ".join(prose(3, 300))
    rows = scan_licences(table(spark, [f"{body}\nReleased under the MIT license!\n{body}", body, None, "",
                                       "This work is licensed under the GNU General Public License,\nversion 3."]))
    assert {(r.doc_id, r.licence, r.dice) for r in rows.collect()} == {(0, "MIT", 1.0), (4, "GPL-3.0", 1.0)}


def test_later_passages_go_and_the_first_stays(spark):
    passage = "\n".join(" ".join(prose(10 + k, 13)) for k in range(4))
    own = ["\n".join(" ".join(prose(100 * i + k, 12)) for k in range(4)) for i in range(1, 5)]
    short = " ".join(prose(5, 9))
    texts = [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}\n{short}", f"{own[2]}\n\n{passage}\n{own[3]}\n{short}",
             None, "", f"{passage}\n{passage}"]
    got = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: texts[0], 1: f"{own[1]}\n{short}", 2: f"{own[2]}\n\n{own[3]}\n{short}", 3: None, 4: "", 5: ""}


def test_leaks_with_other_names_and_numbers(spark):
    question = "If the trader Maria buys 12 apples for 3 dollars and then Maria sells 5 of them how many remain"
    reworded = question.replace("Maria", "Tom").replace("12", "90")
    mixed = question.replace("then Maria", "then Paula")
    body = " ".join(prose(7, 100))
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    docs = table(spark, [f"{body} {question} {body}", f"{body}. {reworded}", body, None, "", mixed])
    got = {(r.doc_id, r.item_id, r.reworded) for r in find_leaks(docs, items).collect()}
    assert got == {(0, 1, False), (1, 1, True)}


def test_near_copies_share_a_class(spark):
    base = prose(8, 400)
    near = [*base[:200], "changed", *base[201:]]
    texts = [" ".join(base), " ".join(prose(9, 400)), " ".join(near), " ".join(base), None, None, "", "", "tiny text"]
    rows = {r.doc_id: r for r in nd.near_duplicates(table(spark, texts)).collect()}
    assert [rows[i].class_id for i in range(9)] == [0, 1, 0, 0, 4, 5, 6, 6, 8]
    assert [i for i in range(9) if rows[i].keep] == [0, 1, 4, 5, 6, 8]


def test_copies_are_found_behind_an_unlike_first_text(spark):
    # Half of each text is a passage that all share, so wide buckets mix all pairs.
    shared, texts = prose(20, 200), []
    for i in range(25):
        own = prose(1000 + i, 200)
        texts += [" ".join(shared + own), " ".join([*shared, *own[:100], "changed", *own[101:]])]
    rows = nd.near_duplicates(table(spark, texts), bands=12, rows=1).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 for i in range(50)}


def test_verdicts_can_be_filtered_without_counting_again(spark):
    plan = quality_verdicts(table(spark, ["some text"])).where("kept")._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("array_distinct") < 10


def test_samples_agree_as_often_as_the_similarity():
    rng = np.random.default_rng(1)
    idf = np.ones(1 << 16, "f4")
    a, b = (np.sort(rng.integers(0, 1 << 32, 300, dtype="u4")) for _ in range(2))
    mixed = np.sort(np.concatenate([a[::2], b[::2]]))
    sampler = nd.Sampler(idf, 2000, 1)
    same = np.mean([x == y for x, y in zip(sampler.keys(a)[:2000], sampler.keys(mixed)[:2000])])
    assert abs(same - nd.similarity(a, mixed, idf)) < 0.05


def test_block_bounds_do_not_change_the_nearest():
    rng = random.Random(4)
    idf = np.array([rng.uniform(1, 5) for _ in range(30)])
    sets = sorted({tuple(sorted(rng.sample(range(30), rng.randint(1, 6)))) for _ in range(400)})
    index = Examples([(s, 1, i % 2, i) for i, s in enumerate(sets)], idf, block=8)
    for q in sets[::25]:
        def cosine(s):
            return sum(idf[t] ** 2 for t in set(s) & set(q)) / np.sqrt(
                sum(idf[t] ** 2 for t in s) * sum(idf[t] ** 2 for t in q))
        want = sorted((cosine(s) for s in sets), reverse=True)[:10]
        assert [s for s, _ in index.nearest(q, 10)] == pytest.approx(want)


def test_toxicity_of_unseen_documents(spark):
    # Invented insults stand for toxic words.
    texts = [" ".join([*prose(i, 40), *(["grumblefink", "snotwort"] if i % 3 == 0 else [])]) for i in range(90)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert all((got[i] >= 0.5) == (i % 3 == 0) for i in range(90)) and got[90] == got[91] < 0.5


@pytest.mark.parametrize("toxic", [0, 1])
def test_toxicity_with_labels_of_one_kind(spark, toxic):
    docs = table(spark, [" ".join(prose(i, 20)) for i in range(20)])
    labels = spark.createDataFrame([(i, toxic) for i in range(10)], "doc_id long, toxic int")
    scores = [r.score for r in score_toxicity(docs, labels).collect()]
    assert len(scores) == 20 and all((s >= 0.5) == bool(toxic) for s in scores)


def test_main_text_of_a_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use <div>cookies</div></div>
    <article><h1>Title &amp; more</h1><p><b>One<br>two&nbsp; three<p>Fo<i>ur</i></p><aside>See also</aside>
    <script>var a = "</p>";</script><form>Mail <input></form><section id="comments"><p>First!</p></section>
    </article><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == "Title & more One two three Four"
    assert main_text("") == "" and main_text("<nav>menu</nav>") == ""
    assert main_text("<p>just text") == "just text"
