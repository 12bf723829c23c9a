"""Rule-based quality filter that runs cheap, selective rules first.

Every document gets the counts the rules share.  The rules themselves form a
cascade: a document that one rule rejects is not shown to the next.  The order
comes from a sample: each rule's cost (seconds per run over the sample) and its
selectivity (share of the sample it rejects) are measured, and rules run by
rejections per second, best first.  The order changes the speed, never the
verdict, since a document is kept only if no rule rejects it.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.llm.settle import settled
from tunecast.llm.windows import with_window_hashes

# ASCII white space, the only characters that part words.
_BLANK = r"[ \t-\r]+"
_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeated_words(grams: Column) -> Column:
    """Words covered by windows whose hash occurs more than once in ``grams``
    (the array column of window hashes, in text order)."""
    indexed = F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i")))

    def covered(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda x, k: (
            F.coalesce(F.get(ordered, k - 1)["g"] == x["g"], F.lit(False))
            | F.coalesce(F.get(ordered, k + 1)["g"] == x["g"], F.lit(False))))
        starts = F.sort_array(F.transform(twins, lambda x: x["i"]))
        zero = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            starts, zero,
            lambda acc, p: F.struct(p.alias("last"),
                                    (acc["n"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("n")),
            lambda acc: acc["n"])

    # The one-element array binds the sorted windows to a lambda variable, so
    # they are sorted once instead of once for each comparison.
    return F.transform(F.array(F.sort_array(indexed)), covered)[0]


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus n_words, word_chars, n_symbols, n_lines, n_dup_lines and
    n_repeat_words, all long.

    Words are runs of characters other than ASCII white space.  A missing text
    counts as one without words.  Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = (docs
           .withColumn("_words", F.array_remove(F.split(text, _BLANK), ""))
           .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")))
           .withColumn("n_words", F.size("_words").cast("long"))
           .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
           .withColumn("n_symbols", F.length(F.regexp_replace(text, _SYMBOLS, "")).cast("long"))
           .withColumn("n_lines", F.size("_lines").cast("long"))
           .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
           .withColumn("_hashes", F.transform("_words", lambda x: F.xxhash64(x))))
    out = with_window_hashes(out, "_hashes", WINDOW, "_grams").withColumn("n_repeat_words", F.when(
        F.size(F.array_distinct("_grams")) < F.size("_grams"), _repeated_words(F.col("_grams")))
        .otherwise(F.lit(0)).cast("long"))
    return settled(out.drop("_words", "_lines", "_hashes", "_grams"), *COUNTS)


def base_failed() -> Column:
    """Too short, or more than a fifth of the words lie in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def default_rules(text_col: str = "text") -> dict[str, Column]:
    """Name → condition that rejects a document, over the text and its counts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    echoes = F.regexp_count(text, F.lit(r"(?<![^ ])([^ ]+) \1(?![^ ])"))
    length = F.try_divide(F.col("word_chars"), F.col("n_words"))
    return {
        "symbols": F.col("n_symbols") > 0.2 * F.col("n_words"),
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "word_length": ~length.between(2.5, 15),
        "few_letters": 2 * letters < F.col("word_chars"),
        "shouting": 2 * capitals > F.col("word_chars"),
        "echoed_words": 4 * echoes > F.col("n_words"),
    }


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second over ``sample``, best first."""
    n = sample.count()
    scores = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.select(F.count_if(rule).alias("n")).first()["n"]
        scores[name] = (rejected + 1 / (n + 1)) / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-scores[name], name))


def quality_verdicts(docs: DataFrame, rules: dict[str, Column] | None = None,
                     text_col: str = "text", sample_rows: int = 2000, seed: int = 7) -> DataFrame:
    """``docs`` plus their counts, ``base_failed`` and ``kept``.

    ``sample_rows`` is about how many rows measure the rules' cost and
    selectivity; every row is judged by every rule it reaches.  Empty and
    missing texts fail, repeated rows get the same verdict, and an empty table
    gives an empty result.  Input columns named like a result column are replaced.
    """
    rules = rules or default_rules(text_col)
    total = docs.count()
    counted = text_counts(docs, text_col)
    sample = counted.select(text_col, *COUNTS)
    if total > sample_rows:
        sample = text_counts(docs.select(text_col).sample(sample_rows / total, seed), text_col)
    sample = sample.persist()
    order = order_rules(sample, rules)
    sample.unpersist()
    verdict = F.when(F.col("base_failed"), F.lit(False))
    for name in order:
        verdict = verdict.when(F.coalesce(rules[name], F.lit(True)), F.lit(False))
    return (counted.withColumn("base_failed", base_failed())
            .withColumn("kept", verdict.otherwise(F.lit(True))))
