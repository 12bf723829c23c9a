"""From raw documents to token ids: filter, remove repeats, drop benchmark leaks, encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes
each result to the shared folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.llm.decontaminate import find_leaks
from tunecast.llm.keys import KEY, doc_key
from tunecast.llm.line_dedup import drop_repeated_lines
from tunecast.llm.near_duplicates import near_duplicates
from tunecast.llm.quality_rules import quality_verdicts
from tunecast.llm.store import stored
from tunecast.llm.text_encoder import default_tokenizer
from tunecast.llm.word_table import encode_and_decode


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects.

    Missing and empty texts are rejected; repeated rows share their verdict.
    """
    # Kept aside, so that no column of the documents is taken for a count.
    rows = docs.select("text", F.struct(*docs.columns).alias("_document"))
    return quality_verdicts(rows).where("kept").select("_document.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those with no
    text left are dropped.  Of repeated rows each is treated alike."""
    cleaned = drop_repeated_lines(docs).where("removed_lines = 0 OR text RLIKE '[^ \\\\s]'")
    if "n_chars" in docs.columns:
        size = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", size)
    return cleaned.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies, and one of rows that repeat id and
    text.  Documents without an id stay if no other one is like them."""
    kept = near_duplicates(docs).where("keep").select(KEY).distinct()
    # Rows that repeat id and text share the key.
    return (docs.withColumn(KEY, doc_key()).join(kept, KEY, "left_semi")
            .dropDuplicates([KEY]).select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question; those without an id as well."""
    keyed = docs.withColumn(KEY, doc_key())
    leaks = find_leaks(keyed, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col=KEY).select(KEY).distinct()
    return keyed.join(leaks, KEY, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    return encode_and_decode(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_text),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
