"""Byte-level BPE encoding that reuses content-defined chunks, and decoding.

A rolling hash cuts every text where its content says so, so passages shared
by several documents fall into equal chunks whatever stands before them. A
chunk is encoded once per worker. A cut can fall inside a word, so the words
next to a join are not trusted: they are put together and encoded again, from
the last place in the left chunk to the first place in the right one where
both agree with the whole text. The ids equal those of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import documents, id_and_text
from blotter.llm.tokens import Words, has_rare_space, in_slices, pieces, tokenizer_definition, words_of

TOKENIZER = "byte_bpe_50k.json"
#: Bytes the rolling hash looks at, and the power of two that sets the mean chunk length (512 bytes).
WINDOW, CHUNK_BITS = 8, 9
#: Chunks remembered per Python worker, about 40 MB.
MOST_CHUNKS = 20_000


def chunk_ends(raw: bytes) -> list[int]:
    """Ends of the chunks of a text: after each window whose hash is small, at a character's end."""
    if len(raw) <= WINDOW:
        return [len(raw)]
    data = np.frombuffer(raw, dtype=np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW).copy().view("<u8").ravel()
    ends = np.flatnonzero((windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CHUNK_BITS) == 0) + WINDOW
    ends = ends[ends < len(raw)]
    return [*ends[(data[ends] & 0xC0) != 0x80].tolist(), len(raw)]


class ChunkEncoder:
    """Encodes texts by chunks and remembers the chunks."""

    def __init__(self, words: Words):
        self.words = words
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}

    def chunk(self, raw: bytes) -> tuple[bytes, bytes, bytes] | None:
        """First word, ids of the words between, last word; None if the chunk has no place to cut."""
        if raw not in self.chunks:
            parts = pieces(raw)
            if len(self.chunks) >= MOST_CHUNKS:
                self.chunks.clear()
            self.chunks[raw] = None if len(parts) < 2 else (
                parts[0], self.words.joined(parts[1:-1]), parts[-1])
        return self.chunks[raw]

    def ids(self, text: str) -> bytes:
        """Ids of the whole text as little-endian 32-bit integers."""
        if has_rare_space(text):
            return self.words.whole(text)
        raw, out, start, open_end = text.encode("utf-8"), [], 0, b""
        for end in chunk_ends(raw):
            known = self.chunk(raw[start:end])
            if known is None:
                open_end += raw[start:end]
            else:
                out += (self.words.joined(pieces(open_end + known[0])), known[1])
                open_end = known[2]
            start = end
        return b"".join(out) + self.words.joined(pieces(open_end))


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> ChunkEncoder:
    """The encoder of this Python worker."""
    return ChunkEncoder(words_of(definition))


def _encode(definition: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = encoder_of(definition)
    for batch in in_slices(batches):
        parts = [encoder.ids(text.as_py()) for text in batch.column("text")]
        ends = np.cumsum([0, *map(len, parts)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every document, without special tokens added.

    ``tokenizer`` is the JSON definition of a byte-level BPE tokenizer. A null
    or empty text has no ids.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        partial(_encode, tokenizer), "doc_id long, ids array<int>")


@lru_cache(maxsize=2)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes that each id stands for.

    Byte-level vocabularies write a byte as a printable character: visible
    Latin-1 bytes as themselves, the rest as the characters from U+0100 on.
    """
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    byte_of = {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(hidden)}
    tokenizer = words_of(definition).tokenizer
    added = tokenizer.get_added_tokens_decoder()
    table = [b""] * (max(tokenizer.get_vocab().values(), default=-1) + 1)
    for token, i in tokenizer.get_vocab().items():
        table[i] = token.encode("utf-8") if i in added else bytes(byte_of[c] for c in token)
    return table


def _decode(definition: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = token_bytes(definition)
    for batch in in_slices(batches):
        ids = batch.column("ids")
        flat, ends = ids.flatten().to_numpy(zero_copy_only=False), np.cumsum(
            [0, *(n or 0 for n in ids.value_lengths().to_pylist())])
        texts = [b"".join(map(table.__getitem__, flat[a:b].tolist())).decode("utf-8", "replace")
                 for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.string())],
                                         ["doc_id", "ids", "text"])


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` stand for, special tokens included."""
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, tokenizer), "doc_id long, ids array<int>, text string")


def round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; token counts with digests of the ids and of the decoded text."""
    definition = tokenizer_definition(TOKENIZER, tokenizer_dir)
    both = decode(encode(documents(spark, data_dir), definition), definition)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
