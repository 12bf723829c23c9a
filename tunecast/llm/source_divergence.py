"""How far the words of each source differ from the other sources of its language.

Every language gets a vocabulary of its own: a CountVectorizer without a bound on
the vocabulary keeps all terms of at least ``min_docs`` documents and turns each
document into an exact sparse vector.  The vectors are summed per source.  A
source then gives each kept term a smoothed share of a thousand million, and two
sources are compared by the chi-square distance of their shares.

Most terms are missing from most sources, and all terms missing from a source have
one share there.  So two sources are compared term by term only where both hold
the term; terms that one of them holds are counted by their share, and the others
are one product.  Shares and distances are whole numbers throughout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import IllegalArgumentException
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunecast.llm.store import stored
from tunecast.session import run_dir

_ALL_TERMS = 2**31 - 1
_OTHER = "".join(map(chr, [*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_UPPER = "".join(map(chr, range(0x41, 0x5B)))


def terms(text: Column) -> Column:
    """Runs of letters and non-ASCII characters, with A to Z in lower case."""
    plain = F.translate(text, _UPPER + _OTHER, _UPPER.lower() + " " * len(_OTHER))
    return F.array_remove(F.split(plain, " "), "")


def share(n: Column, total: Column) -> Column:
    """1 + floor(10⁹ (n + 1) / total), without rounding or overflow."""
    scaled = F.lit(10**9).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)")
    return F.call_function("div", scaled, total.cast("decimal(19,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    """floor((p − q)² / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


def count_terms(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Languages (lang, kept), kept terms (lang, index, term), and their number in
    each source (lang, source, index, n), from ``docs`` of lang, source, text."""
    spark = docs.sparkSession
    path = run_dir(spark, "terms")
    # Letters before the value keep empty languages apart from missing ones.
    (docs.select("source", terms(F.col("text")).alias("terms"), F.concat(F.lit("is-"), "lang").alias("lang"))
     .write.option("compression", "zstd").partitionBy("lang").parquet(path))
    table = spark.read.schema("source string, terms array<string>, lang string").parquet(path)
    sizes, names, counts = [], [], []
    for row in docs.select("lang").distinct().collect():
        part = table.where(F.col("lang") == "is-" + row.lang)
        try:
            model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_docs),
                                    vocabSize=_ALL_TERMS).fit(part)
        except IllegalArgumentException as error:
            if "vocabulary size" not in str(error):
                raise
            sizes.append((row.lang, 0))  # no term is in enough documents
            continue
        vocabulary = model.vocabulary
        sizes.append((row.lang, len(vocabulary)))
        names.append(stored(spark.createDataFrame(enumerate(vocabulary), "index int, term string")
                            .select(F.lit(row.lang).alias("lang"), "index", "term"), "vocabulary"))
        vectors = model.transform(part).select("source", F.unwrap_udt("vector").alias("v"))
        counts.append(stored(
            vectors.select("source", F.inline(F.arrays_zip("v.indices", "v.values")).alias("index", "n"))
            .groupBy("source", "index").agg(F.sum("n").cast("long").alias("n"))
            .select(F.lit(row.lang).alias("lang"), "source", "index", "n"), "source_terms"))
    none = spark.createDataFrame([], "lang string, source string, index int, n long, term string")
    return (spark.createDataFrame(sizes, "lang string, kept long"),
            reduce(DataFrame.union, names, none.select("lang", "index", "term")),
            reduce(DataFrame.union, counts, none.select("lang", "source", "index", "n")))


def compare_sources(docs: DataFrame, min_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Per source of a language its distance to the others, and its typical terms.

    Rows (lang, source, part, item, value, rank).  Part ``pair``: the distance to
    every other source of the language.  Part ``term``: up to ``most_terms`` terms
    with a larger share in the source than in the whole language.  Ranks count from
    the largest value; equal values go by item in code-point order.  Missing text,
    lang and source count as empty; repeated rows count as often as they come; a
    language without kept terms has distances of 0; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    languages, names, counts = count_terms(docs, min_docs)
    groups = (docs.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
              .join(languages, "lang")
              .select("lang", "source", "kept", (F.coalesce("n", F.lit(0)) + F.col("kept")).alias("total"))
              .withColumn("p0", F.when(F.col("kept") > 0, share(F.lit(0), F.col("total")))))
    groups = stored(groups, "sources")
    held = stored(counts.join(groups, ["lang", "source"])
                  .select("lang", "source", "index", share(F.col("n"), F.col("total")).alias("p"), "p0"), "shares")

    def beside(df: DataFrame, prefix: str) -> DataFrame:
        return df.select("lang", *[F.col(c).alias(prefix + c) for c in df.columns if c != "lang"])

    a, b, both_absent = F.col("a_source"), F.col("b_source"), distance(F.col("a_p0"), F.col("b_p0"))
    by_share = stored(held.groupBy("lang", "source", "p", "p0").agg(F.count(F.lit(1)).alias("terms")), "share_counts")
    # Every part adds what its terms change against the case that neither source holds them.
    in_neither = beside(groups, "a_").join(beside(groups, "b_"), "lang").where(a != b).select(
        "lang", a, b, (F.col("a_kept") * F.coalesce(both_absent, F.lit(0))).alias("value"))
    in_first = beside(by_share, "a_").join(beside(groups, "b_"), "lang").where(a != b).select(
        "lang", a, b, F.col("a_terms") * (distance(F.col("a_p"), F.col("b_p0")) - both_absent))
    in_second = beside(by_share, "b_").join(beside(groups, "a_"), "lang").where(a != b).select(
        "lang", a, b, F.col("b_terms") * (distance(F.col("a_p0"), F.col("b_p")) - both_absent))

    def change(p: str, p0: str, q: str, q0: str) -> Column:
        return F.sum(distance(F.col(p), F.col(q)) - distance(F.col(p), F.col(q0))
                     - distance(F.col(p0), F.col(q)) + distance(F.col(p0), F.col(q0)))

    # Both directions of a pair are summed at once.
    in_both = (beside(held, "a_").withColumnRenamed("a_index", "index")
               .join(beside(held, "b_").withColumnRenamed("b_index", "index"), ["lang", "index"]).where(a < b)
               .groupBy("lang", a, b).agg(change("a_p", "a_p0", "b_p", "b_p0").alias("there"),
                                          change("b_p", "b_p0", "a_p", "a_p0").alias("back"))
               .select("lang", F.inline(F.array(*[
                   F.struct(x.alias("a_source"), y.alias("b_source"), F.col(value).alias("value"))
                   for x, y, value in ((a, b, "there"), (b, a, "back"))]))))
    pairs = (in_neither.union(in_first).union(in_second).union(in_both)
             .groupBy("lang", a.alias("source"), F.lit("pair").alias("part"), b.alias("item"))
             .agg(F.sum("value").alias("value")))

    whole = counts.groupBy("lang", "index").agg(F.sum("n").alias("n")).join(names, ["lang", "index"])
    totals = groups.groupBy("lang").agg((F.sum(F.col("total") - F.col("kept")) + F.first("kept")).alias("total"))
    whole = whole.join(totals, "lang").select("lang", "index", "term", share(F.col("n"), F.col("total")).alias("q"))
    typical = (held.join(whole, ["lang", "index"]).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       distance(F.col("p"), F.col("q")).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(typical.withColumn("rank", rank).where(F.col("rank") <= most_terms))
