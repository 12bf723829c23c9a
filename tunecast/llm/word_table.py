"""BPE encoding and decoding through a table of distinct words.

Spark splits the texts into words and counts them; the most frequent distinct
words are encoded once each and sent to every task, where their ids are joined
back to the texts by position.  The table is bounded, so words beyond it (mostly
words that occur once) are encoded where they occur.  Decoding looks each id up
in the id-to-piece table of the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.llm.text_encoder import TextEncoder, slices

_FLUSH = 150_000


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def pieces(encoder: TextEncoder) -> list[bytes]:
    """Bytes of every id of a byte-level vocabulary."""
    symbols, special = _byte_of_symbol(), set(encoder.special)
    out = []
    for i in range(encoder.library.get_vocab_size()):
        token = encoder.library.id_to_token(i) or ""
        out.append(token.encode() if token in special else bytes(symbols[c] for c in token))
    return out


def word_counts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Distinct words of all texts with their number of occurrences."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen = TextEncoder(tokenizer), Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                seen.update(encoder.split(text) or ())
                if len(seen) > _FLUSH:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen = Counter()
        if seen:  # an empty list of words has no type
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def word_table(docs: DataFrame, tokenizer: str, most_words: int, text_col: str = "text") -> dict[str, bytes]:
    """Ids of the ``most_words`` most frequent words."""
    top = (word_counts(docs, tokenizer, text_col).where("n > 1")
           .orderBy(F.desc("n"), "word").limit(most_words).select("word"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"word": batch["word"], "ids": encoder.whole(batch["word"].tolist())})

    rows = top.mapInPandas(encode, "word string, ids binary").toPandas()
    return {w: bytes(i) for w, i in zip(rows["word"], rows["ids"])}


def encode_and_decode(docs: DataFrame, tokenizer: str, most_words: int = 200_000,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ids (array of int), decoded text.

    The ids are those of the library without special tokens added, and the text
    is what it decodes them to.  A missing text counts as empty; rows that
    repeat each give a row; other columns are ignored.
    """
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs, tokenizer, most_words, text_col))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer, table.value)
        piece = pieces(encoder)
        for batch in slices(batches):
            ids = [np.frombuffer(i, encoder.dtype) for i in encoder.encode(batch["text"].fillna("").tolist())]
            yield pd.DataFrame({
                "id": batch["id"].to_numpy(), "ids": [i.astype("i4") for i in ids],
                "decoded": [b"".join(map(piece.__getitem__, i.tolist())).decode("utf-8", "replace")
                            for i in ids]})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    out = source.mapInPandas(run, f"id {kind}, ids array<int>, decoded string")
    return out.withColumnRenamed("id", id_col)


def digests(encoded: DataFrame) -> DataFrame:
    """n_tokens and SHA-256 of the ids (decimal, joined by commas) and of the decoded text."""
    return encoded.select(*[c for c in encoded.columns if c not in ("ids", "decoded")],
                          F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
