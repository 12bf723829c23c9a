"""Find benchmark questions in documents, also with other numbers, names or units.

Both sides are turned into templates: numbers, names and units become typed
placeholders.  Windows of template words are hash-joined.  For each aligned
match the slots are then compared: every value in the question must stand for
one value in the document throughout, or the match is a coincidence of form.

The first word of a sentence may be a name or not, so windows that hold one are
hashed twice, with the word itself and with a placeholder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.llm.keys import KEY, doc_key
from tunecast.llm.store import stored
from tunecast.llm.windows import with_window_hashes

#: Words that are a unit when they follow a number.
UNITS = [
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "gram", "grams", "kilogram", "kilograms", "ounce", "ounces", "pound", "pounds",
    "ton", "tons", "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros",
    "percent", "degree", "degrees", "meter", "meters", "metre", "metres",
]

_NAME = "\u0001"
_OPENER = "\u0002"
_BROADCAST_ROWS = 1_000_000


def _tokens(text: Column) -> Column:
    """Lower-case words; a capital inside a sentence marks a word as a name,
    any other capital as an opener."""
    text = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "")
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll}\d,;] \p{Lu})", _NAME + "$0")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}" + _NAME + r"])\p{Lu}", _OPENER + "$0")
    return F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}" + _NAME + _OPENER + "]+"), "")


def _value(word: Column) -> Column:
    """A word without its mark."""
    return F.translate(word, _NAME + _OPENER, "")


def _is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":")


def _canonical(tokens: Column, openers: bool) -> Column:
    """Words with placeholders for numbers, units and names, and for ``openers`` if wanted."""
    def one(word: Column, i: Column) -> Column:
        return (F.when(F.startswith(word, F.lit(_NAME)), F.lit("<name>"))
                .when(F.startswith(word, F.lit(_OPENER)), F.lit("<name>") if openers else F.substring(word, 2, 1 << 30))
                .when(_is_number(word), F.lit("<number>"))
                .when(word.isin(UNITS) & F.coalesce(_is_number(F.get(tokens, i - 1)), F.lit(False)),
                      F.lit("<unit>"))
                .otherwise(word))
    return F.transform(tokens, one)


def _windows(df: DataFrame, text_col: str, width: int, *keep: str) -> DataFrame:
    """One row per window of ``width`` template words: ``keep``, pos, window hash."""
    hashed = df.withColumn("_tokens", _tokens(F.col(text_col)))
    for openers, out in ((False, "_plain"), (True, "_open")):
        hashed = hashed.withColumn("_hashes", F.transform(_canonical(F.col("_tokens"), openers), lambda w: F.xxhash64(w)))
        hashed = with_window_hashes(hashed, "_hashes", width, out)
    placed = F.zip_with("_plain", "_open", lambda a, b: F.when(a == b, F.array(a)).otherwise(F.array(a, b)))
    # The outer form keeps the optimiser from repeating the windows' expression
    # in a filter on their number; the join drops the rows without a window.
    return (hashed.select(*keep, F.posexplode_outer(placed).alias("pos", "_forms"))
            .select(*keep, "pos", F.explode_outer("_forms").alias("window")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 8, least_words: int = 13,
               id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: id, item id, words (template words covered by the match), slots,
    reworded (whether any slot has another value).  A match needs
    ``least_words`` words in a row, or the whole item if it is shorter.  Items of
    fewer than ``width`` words, empty or missing texts never match.  Rows that
    repeat id and text give one result; an empty benchmark gives none.
    """
    items = stored(benchmark.select(F.col(item_col).alias("item"), F.col(item_text).alias("item_text"))
                   .distinct().withColumn("item_key", F.xxhash64("item", "item_text")), "benchmark_items")
    targets = stored(_windows(items, "item_text", width, "item_key")
                     .where("window IS NOT NULL").withColumnRenamed("pos", "item_pos"), "benchmark_windows")
    sizes = targets.groupBy("item_key").agg(F.count_distinct("item_pos").alias("item_windows"))
    if targets.count() <= _BROADCAST_ROWS:  # 24 bytes a row
        targets = F.broadcast(targets)
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("doc_text"),
                        doc_key(id_col, text_col).alias(KEY))
    hits = (_windows(keyed, "doc_text", width, KEY).join(targets, "window")
            .groupBy(KEY, "item_key", (F.col("pos") - F.col("item_pos")).alias("shift"))
            .agg(F.sort_array(F.collect_set("item_pos")).alias("places"))
            .join(sizes, "item_key")
            .where(F.size("places") >= F.least(F.lit(least_words - width + 1), F.col("item_windows"))))
    aligned = (stored(hits, "benchmark_hits").join(items, "item_key")
               .join(keyed, KEY)
               .withColumn("item_words", _tokens(F.col("item_text")))
               .withColumn("item_form", _canonical(F.col("item_words"), True))
               .withColumn("doc_words", _tokens(F.col("doc_text")))
               .withColumn("covered", F.array_distinct(F.flatten(F.transform(
                   "places", lambda p: F.sequence(p, p + (width - 1))))))
               .withColumn("pairs", F.array_distinct(F.transform(
                   F.filter("covered", lambda q: F.startswith(F.get("item_form", q), F.lit("<"))),
                   lambda q: F.struct(_value(F.get("item_words", q)).alias("asked"),
                                      _value(F.get("doc_words", q + F.col("shift"))).alias("found")))))
               # An opener that stays the same is no slot, unless its word is one elsewhere.
               .withColumn("fixed", F.transform(F.filter(
                   "covered", lambda q: ~F.startswith(F.get("item_words", q), F.lit(_OPENER))
                   & F.startswith(F.get("item_form", q), F.lit("<"))), lambda q: _value(F.get("item_words", q))))
               .withColumn("slots", F.size(F.filter("pairs", lambda p: (p["asked"] != p["found"])
                                                    | F.array_contains("fixed", p["asked"])))))
    consistent = F.size("pairs") == F.size(F.array_distinct("pairs.asked"))
    return (aligned.where(consistent)
            .select("id", "item", F.size("covered").alias("words"), "slots",
                    F.exists("pairs", lambda p: p["asked"] != p["found"]).alias("reworded"))
            .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
            .agg(F.max_by(F.struct("words", "slots", "reworded"), F.struct("words", "slots")).alias("best"))
            .select(id_col, item_col, "best.*"))
