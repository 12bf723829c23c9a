"""Text-preparation jobs over a folder of tables, each (spark, tables_dir) → DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.llm.decontaminate import find_leaks
from tunecast.llm.keys import KEY
from tunecast.llm.licence_scan import scan_licences
from tunecast.llm.line_dedup import drop_repeated_lines
from tunecast.llm.main_text import extract_main_text
from tunecast.llm.near_duplicates import near_duplicates
from tunecast.llm.quality_rules import quality_verdicts
from tunecast.llm.repeated_passages import remove_repeats, summarise_removal
from tunecast.llm.source_divergence import compare_sources
from tunecast.llm.text_encoder import default_tokenizer
from tunecast.llm.token_files import read_token_files, write_token_files
from tunecast.llm.toxicity import score_toxicity
from tunecast.llm.word_table import digests, encode_and_decode


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document, to keep or drop texts by their terms."""
    return scan_licences(_table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (quality_verdicts(_table(spark, tables_dir, "documents").select("doc_id", "text"))
            .select("doc_id", *counts, "base_failed", "kept"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, also a re-parameterised one."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that repeat an earlier run."""
    return drop_repeated_lines(_table(spark, tables_dir, "documents"))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates(_table(spark, tables_dir, "documents")).drop(KEY)


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list each document as read back."""
    files = write_token_files(_table(spark, tables_dir, "documents"),
                              default_tokenizer("word_bpe_49k.json"), end_id=2)
    return read_token_files(files)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    return (score_toxicity(_table(spark, tables_dir, "documents"), labels)
            .select("doc_id", held_out.alias("held_out"), "score",
                    F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "evidence"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return digests(encode_and_decode(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                     default_tokenizer("byte_bpe_50k.json")))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and each source's typical terms."""
    return compare_sources(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand anywhere else."""
    return summarise_removal(remove_repeats(_table(spark, tables_dir, "documents")))
