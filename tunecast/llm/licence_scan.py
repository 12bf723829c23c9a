"""Find licence notices in documents by word-bigram similarity.

Each document is cut into segments: its lines, its paragraphs and the whole
text.  A segment matches a template when the Dice coefficient of their sets of
word bigrams, 2·|A∩B| / (|A| + |B|), reaches a threshold t.  That needs
|B|·t/(2−t) ≤ |A| ≤ |B|·(2−t)/t, so a segment is compared only with the
templates whose bounds admit its size.

A notice can also stand inside a sentence.  A window as long as a template of n
bigrams matches it only if they share t·n of them, so it holds at least one of
any (1−t)·n + 1 bigrams of the template.  These are the template's anchors.
Wherever one occurs in a text, the window that lines up with the template there
is compared as well.

The templates are a fixed list, held as a constant in the plan, so the whole scan
is one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.llm.licence_templates import TEMPLATES


def _normal(text: Column) -> Column:
    """Lower-case words of letters and digits, parted by one space; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _pairs(words: Column) -> Column:
    """Hashes of the neighbouring word pairs of an array column, in their order."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.xxhash64(a, b))


def _bigrams(words: Column) -> Column:
    """Set of hashes of the neighbouring word pairs of an array column."""
    return F.array_distinct(_pairs(words))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[ \n]+"), "")


def _template_table(spark: SparkSession, templates: list[tuple[str, str, str]],
                    threshold: float) -> tuple[Column, Column, Column, Column]:
    """The templates as a constant array of (order, licence, notice, bigrams, low,
    high), the constant array of all their bigrams, that of the anchors' bigrams, and
    that of the anchors with their place in the template and its length."""
    rows = (spark.createDataFrame([(i, *t) for i, t in enumerate(templates)],
                                  "i int, licence string, notice string, text string")
            .withColumn("words", _words(_normal(F.col("text"))))
            .withColumn("pairs", _pairs(F.col("words"))).withColumn("bigrams", F.array_distinct("pairs"))
            .where(F.size("bigrams") > 0).collect())
    ratio = threshold / (2 - threshold)
    table = F.array(*[F.struct(
        F.lit(-r.i).alias("order"), F.lit(r.licence).alias("licence"), F.lit(r.notice).alias("notice"),
        F.lit(r.bigrams).alias("bigrams"), F.lit(len(r.bigrams) * ratio - 1e-9).alias("low"),
        F.lit(len(r.bigrams) / ratio + 1e-9).alias("high")) for r in rows])
    anchors = set()
    for r in rows:
        # Long words make the rarer pairs; any choice finds the same windows.
        size = {b: len(r.words[i]) + len(r.words[i + 1]) for i, b in enumerate(r.pairs)}
        needed = int((1 - threshold) * len(r.bigrams) + 1e-9) + 1
        chosen = set(sorted(r.bigrams, key=lambda b: -size[b])[:needed])
        anchors |= {(b, i, len(r.pairs)) for i, b in enumerate(r.pairs) if b in chosen}
    places = F.array(*[F.struct(F.lit(b).alias("bigram"), F.lit(i).alias("place"), F.lit(n).alias("length"))
                       for b, i, n in sorted(anchors)])
    return table, F.lit(sorted({b for r in rows for b in r.bigrams})), F.lit(sorted({a[0] for a in anchors})), places


def scan_licences(docs: DataFrame, templates: list[tuple[str, str, str]] | None = None,
                  threshold: float = 0.85, slack: int = 2,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence found: id, licence, notice, dice, segments.

    ``dice`` is the best match and ``segments`` the number of matching segments.
    A segment counts for its most similar template only (the first of equals).
    Windows inside longer segments count for licences that no whole segment matches.
    In segments of over ``slack`` times the characters of the longest template only
    such windows are compared.  Documents without a notice, with an empty or missing
    text give no row; repeated rows count as one document; other columns are ignored.
    """
    templates = templates or TEMPLATES
    table, known, rare, anchors = _template_table(docs.sparkSession, templates, threshold)
    longest = slack * max(len(text) for _, _, text in templates)

    def best(bigrams: Column) -> Column:
        n = F.size(bigrams)
        fitting = F.filter(table, lambda t: (t["low"] <= n) & (t["high"] >= n))
        return F.array_max(F.transform(fitting, lambda t: F.struct(
            (2 * F.size(F.array_intersect(bigrams, t["bigrams"])) / (n + F.size(t["bigrams"]))).alias("dice"),
            t["order"].alias("order"), t["licence"].alias("licence"), t["notice"].alias("notice"))))

    def matching(sets: str, whole: bool) -> Column:
        return F.transform(F.filter(F.transform(sets, best), lambda m: m["dice"] >= threshold),
                           lambda m: F.struct(F.lit(whole).alias("whole"), m["dice"].alias("dice"),
                                              m["notice"].alias("notice"), m["licence"].alias("licence")))

    def windows(hit: Column) -> Column:
        """Bigrams of the text where an anchor lines it up with a template."""
        return F.transform(F.filter(anchors, lambda a: a["bigram"] == hit["bigram"]), lambda a: F.array_distinct(
            F.slice("pairs", F.greatest(hit["place"] - a["place"], F.lit(0)) + 1, a["length"])))

    found = (docs.select(F.col(id_col).alias("id"), _normal(F.col(text_col)).alias("t"))
             .withColumn("segments", F.concat(
                 F.split("t", "\n"),
                 F.transform(F.split("t", "\n *\n"), lambda p: F.replace(p, F.lit("\n"), F.lit(" "))),
                 F.array(F.replace("t", F.lit("\n"), F.lit(" ")))))
             .withColumn("short", F.array_distinct(F.filter(
                 "segments", lambda s: F.length(s).between(3, longest))))
             .withColumn("sets", F.filter(
                 F.transform(F.transform("short", _words), _bigrams), lambda b: F.arrays_overlap(b, known)))
             .withColumn("pairs", _pairs(_words(F.col("t"))))
             .withColumn("hits", F.when(F.arrays_overlap("pairs", rare), F.filter(
                 F.transform("pairs", lambda b, i: F.struct(b.alias("bigram"), i.alias("place"))),
                 lambda h: F.array_contains(rare, h["bigram"]))).otherwise(F.array()))
             .withColumn("inside", F.array_distinct(F.flatten(F.transform("hits", windows))))
             .withColumn("matches", F.concat(matching("sets", True), matching("inside", False)))
             # The outer form keeps the optimiser from repeating all of the above in
             # a filter on the number of matches.
             .select("id", F.explode_outer("matches").alias("m")).where("m IS NOT NULL"))
    return (found.groupBy("id", "m.licence")
            .agg(F.max(F.struct("m.whole", "m.dice", "m.notice")).alias("top"),
                 F.count_if("m.whole").alias("segments"), F.count(F.lit(1)).alias("all"))
            .select(F.col("id").alias(id_col), "licence", "top.notice", "top.dice",
                    F.when(F.col("top.whole"), F.col("segments")).otherwise(F.col("all")).alias("segments")))
