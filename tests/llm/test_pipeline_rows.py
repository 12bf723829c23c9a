"""Rows without an id or with a repeated one, made up for the tests, in the pipeline's stages."""

from __future__ import annotations

import random

import corpus_pipeline
from tunecast.llm.near_duplicates import near_duplicates


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(60))


def test_documents_without_an_id_stay_unless_they_leak(spark, tmp_path):
    question = prose(3)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, prose(1)), (None, prose(2)), (None, question), (4, prose(4))],
                                 "doc_id long, text string")
    unique = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path))
    assert unique.count() == 4
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {r.text for r in clean.collect()} == {prose(1), prose(2), prose(4)}


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(2)), (2, prose(1)), (None, prose(5)), (None, prose(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates(docs).where("keep").count() == 3
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted([prose(1), prose(2), prose(5)])


def test_all_stages_from_start_to_end(spark, tmp_path):
    question, shared = prose(3), "\n".join(prose(20 + i) for i in range(3))
    texts = [prose(1), prose(2), prose(2) + " and more", question, None, "", "too short",
             f"{prose(4)}\n{shared}", f"{prose(5)}\n{shared}"]
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    (spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(out) in ([0, 1, 7, 8], [0, 2, 7, 8])
    assert out[0].decoded == texts[0] and out[7].decoded == texts[7] and out[8].decoded == prose(5)
    kept = corpus_pipeline.keep_good_text(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), "")
    assert {r.n_words for r in kept.collect()} == {7}
