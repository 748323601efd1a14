"""Tokenizers on the executors, with a bounded memory of what they have encoded."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import pyarrow as pa
from tokenizers import Tokenizer

#: White space other than the six ASCII characters. Where a text has some, the
#: places at which it may be cut are harder to tell, so it is encoded whole.
_RARE_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_PIECES = re.compile(rb"[ \t-\r]*(?:[A-Za-z]+(?=[.,])|[^ \t-\r]+)|[ \t-\r]+")
#: Words remembered per Python worker, about 100 MB. Frequent words come early
#: and stay; words met later are encoded each time.
MOST_WORDS = 500_000


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``.

    The text travels with the tasks, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Words(dict):
    """Ids of words as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def whole(self, text: str) -> bytes:
        """Ids of a text that the library encodes in one go."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        return self.learnt([word])[word]

    def learnt(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Encode new words together, which costs less than one by one, and remember them while there is room."""
        words = list(words)
        coded = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in words], add_special_tokens=False)
        new = {word: pack(f"<{len(c.ids)}I", *c.ids) for word, c in zip(words, coded)}
        if len(self) < MOST_WORDS:
            self.update(new)
        return new

    def joined(self, words: list[bytes]) -> bytes:
        """Ids of words in a row."""
        ids = list(map(self.get, words))
        if None in ids:
            new = self.learnt({word for word, known in zip(words, ids) if known is None})
            ids = [new[word] if known is None else known for word, known in zip(words, ids)]
        return b"".join(ids)


@lru_cache(maxsize=2)
def words_of(definition: str) -> Words:
    """The memory of this Python worker for a tokenizer; later tasks go on using it."""
    return Words(definition)


def has_rare_space(text: str) -> bool:
    """Whether a text must be encoded whole."""
    return _RARE_SPACE.search(text) is not None


def pieces(text: bytes) -> list[bytes]:
    """Split before white space, and before a full stop or comma after letters: no token spans such a place."""
    return _PIECES.findall(text)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that what is made of one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
