"""Token ids of whole texts, with a cache of words.

Byte-level BPE never merges across the space before a word. So a text's ids are
those of its words in turn, and only words not met lately need the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Cached words; beyond, only those of the texts at hand stay.
MOST_WORDS = 500_000
#: New words that the tokenizer gets in one text.
_TOGETHER = 500

# Two spaces or a space before other white space belong together, so such texts are encoded as they are.
_IRREGULAR = re.compile(r" (?:\s|\Z)")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def slices(batch: pa.RecordBatch, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``max_bytes``, of one row at least."""
    rows = max(1, batch.num_rows * max_bytes // max(1, batch.nbytes))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


class Encoder:
    """Encodes texts with a tokenizer file, without special tokens being added.

    Strings of special tokens inside a text become those tokens, or ordinary
    text with ``special=False``.
    """

    def __init__(self, path: str, special: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks share the cores already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [t.content for t in added] if special else []
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.words: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words that follow a space, many in one text."""
        groups = [words[at : at + _TOGETHER] for at in range(0, len(words), _TOGETHER)]
        for group, data in zip(groups, self._plain([" " + " ".join(g) for g in groups])):
            starts = np.flatnonzero(self.opens[np.frombuffer(data, "<u4")]) * 4
            if len(starts) == len(group):
                edges = [*starts.tolist(), len(data)]
                self.words.update(zip(group, [data[a:b] for a, b in zip(edges, edges[1:])]))
            else:
                self.words.update(zip(group, self._plain([" " + word for word in group])))

    def _is_plain(self, text: str) -> bool:
        return _IRREGULAR.search(text) is not None or any(x in text for x in self.special)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        texts = [text or "" for text in texts]
        split = [None if self._is_plain(text) else text.split(" ") for text in texts]
        # What no space precedes is encoded by itself.
        heads = self._plain([text if words is None else words[0] for text, words in zip(texts, split)])
        tails = [words[1:] if words else [] for words in split]
        met = set(chain.from_iterable(tails))
        if len(self.words) > MOST_WORDS:
            self.words = {word: self.words[word] for word in met if word in self.words}
        self._learn(list(met - self.words.keys()))
        return [head + b"".join(map(self.words.__getitem__, tail)) for head, tail in zip(heads, tails)]


_encoders: dict[tuple[str, bool], Encoder] = {}


def encoder(path: str, special: bool = True) -> Encoder:
    """One encoder per file, treatment of special tokens and Python process."""
    if (path, special) not in _encoders:
        _encoders[path, special] = Encoder(path, special)
    return _encoders[path, special]
