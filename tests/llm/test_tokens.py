"""Token operators against the tokenizers library itself."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tunecast.llm.separator_scan import count_document_tokens
from tunecast.llm.text_encoder import default_tokenizer
from tunecast.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from tunecast.llm.word_table import digests, encode_and_decode

# Made up for the test: odd white space, special tokens' text, several scripts.
TEXTS = ["Plain words, it's 12 o'clock.", "", None, "  two  spaces\n\n\tand tabs \r\n end  ", "a<|endoftext|>b  <|endoftext|> c",
         "Größe ÉCOLE ñandú Σίσυφος 漢字 🙂 ́x", "x\x1cy\x1f z\x85w v　u", "word " * 3000, "same", "same", "İstanbul ﬁn"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "de", i) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, ids long")


def test_round_trip_equals_the_library(docs):
    path = default_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in digests(encode_and_decode(docs, path, most_words=3)).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids), text
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_texts_without_words_and_empty_tables(spark):
    path = default_tokenizer("byte_bpe_50k.json")
    rows = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string").repartition(4)
    assert sorted((r.doc_id, r.ids, r.decoded) for r in encode_and_decode(rows, path).collect()) == [(1, [], ""), (2, [], "")]
    assert encode_and_decode(rows.limit(0), path).count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_give_back_every_document(docs, bits):
    path = default_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = [tuple(r) for r in read_token_files(write_token_files(docs, path, 2, bits)).orderBy("doc_id").collect()]
    want, start = [], 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    for n in (1, 7, 1000):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype="u4")
        assert (from_planes(to_planes(ids, bits), n) == ids).all()


def test_documents_across_block_edges(spark, tmp_path):
    rng = np.random.default_rng(3)
    lengths = [0, 5, 0, 40, 1, *rng.integers(0, 12, 50).tolist(), 33]
    ids = [x for n in lengths for x in [*[7] * n, 9]] + [7] * 4
    (tmp_path / "a.bin").write_bytes(np.array(ids, "<u2").tobytes())
    (tmp_path / "b.bin").write_bytes(b"")
    files = spark.createDataFrame([(str(tmp_path / f), (tmp_path / f).stat().st_size) for f in ("a.bin", "b.bin")],
                                  "path string, length long")
    for block in (1, 8, 1000):
        rows = count_document_tokens(files, 9, block_ids=block).orderBy("document").collect()
        assert [(r.n_tokens, r.closed) for r in rows] == [*((n, True) for n in lengths), (4, False)]
