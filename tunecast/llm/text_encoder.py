"""Encode texts with a ``tokenizers`` file, each distinct word once per process.

A text is cut at white space into words: a run of other characters with the one
space before it.  BPE never joins across such a cut, so the ids of the words,
one after the other, are the ids of the text.  Each word still goes through the
library whole: its normaliser, splitter and merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd

_WORDS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Python counts these control characters as white space, the library doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")

# The space in the vocabulary of a byte-level model.
_SPACE_SYMBOL = "\u0120"
_JOINED = 2_000


class TextEncoder:
    """Ids of texts, as little-endian bytes of ``dtype``."""

    def __init__(self, path: str, known: dict[str, bytes] | None = None, most_words: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.dtype = "<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4"
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        # Ids that end a word (models with a suffix for that) or begin one with its space.
        suffix = self.library.model.end_of_word_suffix
        self.edge_ends = bool(suffix)
        tokens = [self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size())]
        self.edge = np.array([t.endswith(suffix) if suffix else t.startswith(_SPACE_SYMBOL) for t in tokens])
        self.known, self.most_words = known or {}, most_words
        self.table = dict(self.known)

    def whole(self, texts: list[str]) -> list[bytes]:
        """Ids by one library call, without the word table."""
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids.

        Words of letters after a space, with or without a punctuation mark at the
        end, are encoded as one text, which is cut again at the ids that mark a
        word's edge.  All others are encoded one by one.
        """
        plain, marked, others = [], [], []
        for w in words:
            if w[0] != " ":
                others.append(w)
            elif w[1:].isalpha():
                plain.append(w)
            elif w[-1] in ".,;:!?" and w[1:-1].isalpha():
                marked.append(w)
            else:
                others.append(w)
        for group, parts in ((plain, 1), (marked, 2 if self.edge_ends else 1)):
            for k in range(0, len(group), _JOINED):
                some = group[k:k + _JOINED]
                ids = np.array(self.library.encode_batch_fast(["".join(some)], add_special_tokens=False)[0].ids,
                               self.dtype)
                edges = np.flatnonzero(self.edge[ids])
                if len(edges) != parts * len(some):
                    others += some
                    continue
                cuts = [0, *(edges[parts - 1::parts] + 1)] if self.edge_ends else [*edges, len(ids)]
                cuts, data = (np.array(cuts) * ids.itemsize).tolist(), ids.tobytes()
                yield from zip(some, (data[a:b] for a, b in zip(cuts, cuts[1:])))
        yield from zip(others, self.whole(others))

    def split(self, text: str) -> list[str] | None:
        """Words of a text, or None when it must be encoded whole."""
        if any(s in text for s in self.special) or _SEPARATORS.search(text):
            return None
        return _WORDS.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.  Pass some hundred at a time: their words are held at once."""
        split = [self.split(t) for t in texts]
        new = set().union(*filter(None, split)) - self.table.keys()
        if len(self.table) + len(new) > len(self.known) + self.most_words:
            self.table = dict(self.known)
            new = set().union(*filter(None, split)) - self.table.keys()
        self.table.update(self.words(list(new)))
        return [self.whole([t])[0] if w is None else b"".join(map(self.table.__getitem__, w))
                for t, w in zip(texts, split)]


def slices(batches: Iterator[pd.DataFrame], rows: int = 256) -> Iterator[pd.DataFrame]:
    """Cut batches into frames of at most ``rows`` rows, to bound a task's memory."""
    for batch in batches:
        for k in range(0, len(batch), rows):
            yield batch.iloc[k:k + rows]


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
