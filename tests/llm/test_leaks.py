"""Benchmark questions in documents, both made up for the tests."""

from __future__ import annotations

from tunecast.llm.decontaminate import find_leaks


def test_names_that_open_sentences_are_slots(spark):
    question = "Maria buys 12 apples for 3 dollars. Maria sells 5 apples to Paul. How many apples remain?"
    texts = [question, question.replace("Maria", "Tom"), question.lower().replace("paul", "Paul"),
             question.replace("Maria sells", "Tom sells"), f"An old riddle: {question.replace('Maria', 'Tom')} Who knows?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    got = {r.doc_id: (r.words, r.slots, r.reworded) for r in find_leaks(docs, items).collect()}
    # Numbers 12, 3 and 5, the unit and Paul, and Maria where another name stands for her.
    assert got == {0: (17, 5, False), 1: (17, 6, True), 2: (17, 5, False), 4: (17, 6, True)}
