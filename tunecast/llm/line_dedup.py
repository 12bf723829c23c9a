"""Delete runs of lines that repeat an earlier run, within or across documents.

Fingerprints are chosen by winnowing over line hashes.  A shingle is the lines
from one line on until they hold ``noise_words`` words.  Of the shingles that
start within ``run_words − noise_words`` words of any line, the one with the
least hash is a fingerprint.  Both copies of a run make the same choice, so any
repeated run of at least ``run_words`` words has a fingerprint in common, and
nothing shorter than ``noise_words`` is ever matched.

Each later occurrence of a fingerprint is joined with its first one, never with
all others, and the match is extended line by line both ways.  A passage that a
third of all documents hold thus costs one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunecast.llm.keys import KEY, doc_key
from tunecast.llm.settle import settled
from tunecast.llm.store import stored


def _common_prefix(a: Column, b: Column) -> Column:
    """Number of leading elements in which two arrays agree."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(a), F.size(b))).cast("int")


def _line_hashes(text: Column) -> Column:
    """Hash of each line that holds a word, without the white space at its ends."""
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return F.transform(worded, lambda line: F.xxhash64(F.trim(F.translate(line, "\r\t", "  "))))


def fingerprints(docs: DataFrame, run_words: int, noise_words: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Selected shingles: g (hash), id, document key, line.

    Lines are compared without white space at their ends; lines without a word
    take no part and are not numbered.
    """
    lines = (docs.select(F.col(id_col).alias("id"), doc_key(id_col, text_col).alias(KEY),
                         F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
             .withColumn("words", F.array_remove(F.split("line", r"[ \t-\r]+"), ""))
             .where(F.size("words") > 0)
             .select("id", KEY, "pos", F.xxhash64(F.trim(F.translate("line", "\r\t", "  "))).alias("h"),
                     F.size("words").alias("n"))
             .repartition(KEY).dropDuplicates([KEY, "pos"]))
    in_doc = Window.partitionBy(KEY).orderBy("pos")
    placed = lines.withColumn(
        "start", F.coalesce(F.sum("n").over(in_doc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    placed = placed.withColumn("line", F.row_number().over(in_doc) - 1)
    by_word = Window.partitionBy(KEY).orderBy("start")
    shingle = by_word.rangeBetween(0, noise_words - 1)
    marked = placed.withColumn("g", F.when(F.sum("n").over(shingle) >= noise_words,
                                           F.xxhash64(F.collect_list("h").over(shingle))))
    least = F.min(F.when(F.col("g").isNotNull(), F.struct("g", "line"))).over(
        by_word.rangeBetween(0, run_words - noise_words))
    chosen = marked.withColumn("least", least)
    # A shingle is selected when it is the least of some window that starts at
    # or before it, within the window's width.
    winners = F.collect_set("least.line").over(by_word.rangeBetween(noise_words - run_words, 0))
    return (chosen.withColumn("winners", winners)
            .where(F.col("g").isNotNull() & F.array_contains("winners", F.col("line")))
            .select("g", "id", KEY, "line"))


def repeated_runs(docs: DataFrame, run_words: int = 50, noise_words: int = 40,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ranges (document key, from_line, to_line) of lines with words, numbered from
    0, that repeat an earlier run."""
    prints = stored(fingerprints(docs, run_words, noise_words, id_col, text_col), "line_prints")
    place = F.struct("id", KEY, "line")
    first = (prints.groupBy("g").agg(F.min(place).alias("at"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("g", "at"))
    # Only repeated fingerprints are given the lines around them.  A run starts at
    # most run_words − noise_words words, hence lines, before its first
    # fingerprint, and ends within run_words lines after its last one.
    lines = (docs.select(doc_key(id_col, text_col).alias(KEY), _line_hashes(F.col(text_col)).alias("lines"))
             .dropDuplicates([KEY]))
    reach = run_words - noise_words
    found = stored(
        prints.join(first, "g").join(lines, KEY)
        .withColumn("before", F.slice("lines", F.greatest(F.col("line") - reach, F.lit(0)) + 1,
                                      F.least(F.col("line"), F.lit(reach))))
        .withColumn("after", F.slice("lines", F.col("line") + 1, F.lit(2 * run_words + 1)))
        .drop("lines"), "repeated_prints")
    source = (found.where(place.eqNullSafe(F.col("at")))
              .select("g", F.col("before").alias("before0"), F.col("after").alias("after0")))
    later = (found.where(~place.eqNullSafe(F.col("at"))).drop("at").join(source, "g"))
    back = _common_prefix(F.reverse("before"), F.reverse("before0"))
    return (later.withColumn("back", back)
            .withColumn("ahead", _common_prefix(F.col("after"), F.col("after0")))
            .where("ahead > 0")
            .select(KEY, (F.col("line") - F.col("back")).alias("from_line"),
                    (F.col("line") + F.col("ahead") - 1).alias("to_line")))


def drop_repeated_lines(docs: DataFrame, run_words: int = 50, noise_words: int = 40,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later repeated runs deleted from the text, plus removed_lines.

    The first copy, in order of id and line, stays.  A document whose whole text
    repeats keeps an empty text; a missing text stays missing.  Rows that repeat
    id and text count as one document and get the same result.
    """
    runs = (repeated_runs(docs, run_words, noise_words, id_col, text_col)
            .groupBy(KEY).agg(F.collect_set(F.struct("from_line", "to_line")).alias("_runs")))
    keyed = docs.withColumn(KEY, doc_key(id_col, text_col)).join(runs, KEY, "left")
    gone = F.flatten(F.transform("_runs", lambda r: F.sequence(
        F.get("_worded", r["from_line"]), F.get("_worded", r["to_line"]))))
    cleaned = (keyed
               .withColumn("_lines", F.when(F.col("_runs").isNotNull(), F.split(text_col, "\n")))
               .withColumn("_worded", F.filter(F.sequence(F.lit(0), F.size("_lines") - 1),
                                               lambda i: F.get("_lines", i).rlike(r"[^ \t-\r]")))
               .withColumn("_kept", F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone))
               .withColumn(text_col, F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(
                   F.array_join(F.transform("_kept", lambda i: F.get("_lines", i)), "\n")))
               .withColumn("removed_lines", F.when(F.col("_runs").isNull(), F.lit(0))
                           .otherwise(F.size("_lines") - F.size("_kept")))
               .select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines"))
    return settled(cleaned, text_col, "removed_lines")
