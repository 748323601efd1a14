"""Long repeated substrings, found by ranking positions at growing lengths.

A suffix array built by prefix doubling ranks every position of the corpus,
pairs the rank with the one further on, and sorts again until a position is
unique or the threshold is passed. Holding all positions would take many times
the corpus, so positions are ranked in groups here:

1. Every window of ``LENGTH`` bytes is represented by its smallest hashed
   ``SEED`` bytes. Neighbouring windows mostly share that seed and form one
   row. Rows whose seed is unique are dropped.
2. One row of each distinct text that is left is divided into blocks of
   ``BLOCK`` windows, ranked by seed and by all bytes the windows of a block
   have in common. Unique blocks are dropped.
3. Blocks that differ outside the common bytes are ranked window by window.

At each length, rows that agree in everything they cover are settled at once.
Every byte of a window that occurs elsewhere is marked; the result is exact up
to collisions of two 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import documents, id_and_text, settled

LENGTH, SEED, BLOCK = 400, 64, 16
#: Windows hashed at a time, which bounds the memory for very long texts.
STRETCH = 1 << 20

_GRAMS = LENGTH - SEED + 1
_BASE = 0x9E3779B97F4A7C13
_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    out = np.full(STRETCH + 2 * LENGTH, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Hashes:
    """Hashes of the substrings of a text; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * _DOWN[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start to each end."""
        return (self.sums[end] - self.sums[start]) * _UP[start]


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def seeds(data: np.ndarray) -> list[np.ndarray]:
    """Rows of windows that share a seed: its place, first and last window, its hash, the hash of all bytes."""
    parts = []
    for start in range(0, len(data) - LENGTH + 1, STRETCH):
        part = data[start:start + STRETCH + LENGTH - 1]
        hashes, at = Hashes(part), np.arange(len(part) - SEED + 1)
        grams = hashes.of(at, at + SEED)
        order = (grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(31) << np.uint64(31) | at.astype(np.uint64)
        chosen = (smallest_in_windows(order, _GRAMS) & np.uint64((1 << 31) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        last = np.r_[first[1:], len(chosen)] - 1
        seed = chosen[first]
        whole = hashes.of(first, last + LENGTH) ^ ((seed - first).astype(np.uint64) * np.uint64(_BASE))
        parts.append([seed + start, first + start, last + start, grams[seed].view(np.int64), whole.view(np.int64)])
    return [np.concatenate(column) for column in zip(*parts)] if parts else [np.zeros(0, dtype=np.int64)] * 5


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "at", "first", "last", "seed", "whole"]
    for batch in batches:
        found = [(doc.as_py(), seeds(np.frombuffer(text.as_py().encode("utf-8"), dtype=np.uint8)))
                 for doc, text in zip(batch.column("doc_id"), batch.column("text"))]
        columns = [np.concatenate([f[i] for _, f in found]) if found else np.zeros(0, dtype=np.int64)
                   for i in range(5)]
        ids = pa.array([doc for doc, _ in found], pa.int64()).take(
            pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for _, f in found])))
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names)


def blocks(text: bytes, at: int, first: int, last: int) -> Iterator[tuple[int, int, int, bytes, bytes]]:
    """Blocks of the windows ``first`` to ``last``, aligned to the seed at ``at``.

    Yields the least and greatest distance from window to seed, the hash of the
    bytes that a full block has in common, and the bytes before and after them.
    """
    data = text[first:last + LENGTH]
    near = np.arange((at - last) // BLOCK, (at - first) // BLOCK + 1) * BLOCK
    start = at - near
    end = start - (BLOCK - 1) + LENGTH
    common = Hashes(np.frombuffer(data, dtype=np.uint8)).of(start - first, end - first).view(np.int64)
    for n, s, e, h in zip(near.tolist(), start.tolist(), end.tolist(), common.tolist()):
        low, high = max(first, s - BLOCK + 1), min(last, s)
        yield at - high, at - low, h, text[low:s], text[e:high + LENGTH]


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["seed", "whole", "nearest", "farthest", "common", "before", "after"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column("text"), batch.column("wanted")):
            raw = text.as_py().encode("utf-8")
            for w in wanted.as_py():
                rows += [(w["seed"], w["whole"], *b) for b in blocks(raw, w["at"], w["first"], w["last"])]
            if len(rows) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def ranked(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Drop rows that are alone with their keys; ``alike`` tells whether all with these keys agree in ``whole``."""
    sizes = settled(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                            (F.min("whole") == F.max("whole")).alias("alike"))
                        .where("n > 1").drop("n"), name)
    return rows.join(sizes, keys)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, arrays of ``(start, end)`` bytes covered by repeated windows, overlapping ones apart."""
    rows = settled(docs.where("doc_id is not null").mapInArrow(
        _seed_rows, "doc_id long, at long, first long, last long, seed long, whole long"), "seeds")
    found = settled(ranked(rows, ["seed"], "seed-ranks"), "repeated-seeds")
    mixed = found.where("not alike")
    texts = settled(mixed.groupBy("seed", "whole").agg(F.count(F.lit(1)).alias("copies"),
                                                       F.min(F.struct("doc_id", "at", "first", "last")).alias("one")),
                    "distinct-texts")
    wanted = texts.groupBy("one.doc_id").agg(F.collect_list(
        F.struct("seed", "whole", "one.at", "one.first", "one.last")).alias("wanted"))
    divided = settled(docs.join(wanted, "doc_id").select("text", "wanted").mapInArrow(
        _block_rows, "seed long, whole long, nearest int, farthest int, common long, before binary, after binary")
        .withColumnRenamed("whole", "text_hash").withColumn("whole", F.xxhash64("before", "after")), "blocks")
    shared = settled(ranked(divided, ["seed", "common"], "block-ranks"), "repeated-blocks")
    # A window at distance d from the seed has d mod BLOCK bytes before the common ones.
    before = F.col("distance") % BLOCK
    windows = (shared.where("not alike")
               .withColumn("distance", F.explode(F.sequence("nearest", "farthest")))
               .select("seed", "common", "text_hash", "distance", F.lit(0).alias("whole"), F.xxhash64(
                   before, F.col("before").substr(F.octet_length("before") - before + 1, before),
                   F.col("after").substr(F.lit(1), BLOCK - 1 - before)).alias("window")))
    single = ranked(settled(windows, "windows"), ["seed", "common", "window"], "window-ranks")
    copied = texts.where("copies > 1").select("seed", "whole", (F.col("one.at") - F.col("one.last")).alias("nearest"),
                                              (F.col("one.at") - F.col("one.first")).alias("farthest"))
    partly = (shared.where("alike").select("seed", F.col("text_hash").alias("whole"), "nearest", "farthest")
              .unionByName(single.select("seed", F.col("text_hash").alias("whole"), F.col("distance").alias("nearest"),
                                         F.col("distance").alias("farthest")))
              .join(texts.where("copies = 1").select("seed", "whole"), ["seed", "whole"], "left_semi"))
    repeated = settled(copied.unionByName(partly).groupBy("seed", "whole")
                       .agg(F.collect_list(F.struct("nearest", "farthest")).alias("at_distance")), "repeated-texts")
    spans = mixed.join(repeated, ["seed", "whole"]).select("doc_id", F.transform("at_distance", lambda d: F.struct(
        (F.col("at") - d["farthest"]).alias("start"), (F.col("at") - d["nearest"] + LENGTH).alias("end"))).alias("s"))
    plain = found.where("alike").select("doc_id", F.array(F.struct(
        F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))).alias("s"))
    return plain.unionByName(spans).groupBy("doc_id").agg(F.flatten(F.collect_list("s")).alias("spans"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans that overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, counts, removed, kept = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            raw, gone = text.as_py().encode("utf-8"), merged([(s["start"], s["end"]) for s in spans.as_py() or ()])
            edges = [0, *(edge for span in gone for edge in span), len(raw)]
            lengths.append(len(raw))
            counts.append(len(gone))
            removed.append(sum(end - start for start, end in gone))
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (lengths, removed, counts)),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes that lie in a repeated string of ``LENGTH`` bytes.

    A string counts as repeated when it starts anywhere else too, in any
    document; all its copies go. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes, which need not
    be whole characters. Null texts are empty. Repeated rows are copies of each
    other, and so lose all windows. Rows with a null id are returned unchanged
    and not compared.
    """
    rows = id_and_text(docs, id_col, text_col)
    spans = settled(repeated_windows(rows), "spans")
    return rows.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed bytes, with a digest and the length of what remains, for the whole documents table."""
    return remove_repeated_substrings(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.octet_length("kept").cast("long").alias("n_kept"))
