"""Packing of documents into training sequences by best fit, longest first.

Every document becomes pieces of at most one sequence length. Which sequence a
piece goes to depends on its length alone, so the packing is planned on the
histogram of piece lengths, which has at most as many rows as a sequence has
tokens, however large the corpus is. The plan equals placing the pieces one by
one, longest first, each into the open sequence that it fills best. Spark then
numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.common import documents, id_and_text, settled
from blotter.llm.tokens import has_rare_space, in_slices, tokenizer_definition, words_of

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
#: The id that ends every document.
END_ID = 0
#: First UTF-8 bytes of the combining marks U+0300 to U+036F.
MARK_LEADS = (b"\xcc", b"\xcd")
#: Pieces of one length that one task numbers, roughly.
NUMBERED_TOGETHER = 100_000


class OpenSequences:
    """Open sequences by remaining capacity; a segment tree finds the tightest that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, remaining: int) -> None:
        node = remaining + self.leaves
        self.filled[node] = bool(self.ranges[remaining])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def add(self, remaining: int, first: int, count: int) -> None:
        """Sequences ``first`` to ``first + count - 1`` have this capacity left."""
        if count and remaining:
            self.ranges[remaining].append((first, count))
            self._mark(remaining)

    def take(self, remaining: int) -> tuple[int, int]:
        """Remove and return one range of sequences with this capacity."""
        taken = self.ranges[remaining].pop()
        self._mark(remaining)
        return taken

    def tightest(self, length: int) -> int | None:
        """Smallest remaining capacity of at least ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.leaves


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for all pieces, as rows ``(length, rank, sequence, each, offset)``.

    A row covers the pieces of ``length`` from number ``rank`` on, up to the
    next row: ``each`` of them go into ``sequence`` from ``offset`` on, the next
    ``each`` into the sequence after it, and so on.
    """
    opened, plan, used = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            remaining = opened.tightest(length)
            if remaining is None:
                remaining = capacity
                first, count = used, -(-left // (capacity // length))
                used += count
            else:
                first, count = opened.take(remaining)
            each = remaining // length
            plan.append((length, rank, first, each, capacity - remaining))
            full = min(count, left // each)
            opened.add(remaining - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if full < count:
                rest = left
                opened.add(remaining - rest * length, first + full, 1 if rest else 0)
                rank, left = rank + rest, 0
                opened.add(remaining, first + full + bool(rest), count - full - bool(rest))
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def _cut(definition: str, capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = words_of(definition)
    for batch in in_slices(batches):
        rows = []
        for key, text in zip(batch.column("doc_id"), batch.column("text")):
            key, text = key.as_py(), text.as_py()
            if "<|" in text or has_rare_space(text):
                ids = words.whole(text)
            else:
                raw = text.encode("utf-8")
                # Letters are lower-cased by the tokenizer as well; doing it here first
                # lets more words share their ids. Special tokens are case-sensitive,
                # and the tokenizer joins letters with combining marks before it lower-cases.
                ids = words.joined((raw if any(lead in raw for lead in MARK_LEADS) else raw.lower()).split())
            ids += END_ID.to_bytes(4, "little")
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start:start + 4 * capacity]
                rows.append((key, piece, start // 4, len(part) // 4, zlib.crc32(part)))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
            ["doc_id", "piece", "start", "length", "ids_crc32"])


def _place(plan: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = (plan[:, 0] << 44) + plan[:, 1]
    order = np.argsort(keys)
    keys, plan = keys[order], plan[order]
    for batch in batches:
        length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
        _, start, first, each, offset = plan[np.searchsorted(keys, (length << 44) + rank, side="right") - 1].T
        nth = rank - start
        out = batch.drop_columns(["rank"])
        yield out.append_column("sequence_id", pa.array(first + nth // each)).append_column(
            "offset", pa.array(offset + nth % each * length))


def numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Add ``rank``, 0 to n - 1 among the pieces of equal length.

    Pieces of a length are dealt to several groups by a hash, each group is
    numbered by itself and shifted by the sizes of the groups before it, so a
    length that many pieces share is spread over many tasks.
    """
    groups = max(16, total // NUMBERED_TOGETHER)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy("length", "part").count()
              .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (dealt.withColumn("nth", F.row_number().over(within)).join(shifts, ["length", "part"])
            .select(*pieces.columns, (F.col("shift") + F.col("nth") - 1).alias("rank")))


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Place of every piece of every document in a packed sequence.

    Returns ``doc_id``, ``piece``, ``start`` (ids of the document before the
    piece), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. A null or
    empty text is one piece that holds the end id alone. Repeated rows are
    packed as often as they occur. An empty table gives no sequences.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    cut = settled(id_and_text(docs, id_col, text_col).mapInArrow(partial(_cut, tokenizer, capacity), schema), "pieces")
    counts = {row["length"]: row["count"] for row in cut.groupBy("length").count().collect()}
    return numbered(cut, sum(counts.values())).mapInArrow(
        partial(_place, plan_packing(counts, capacity)), f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole documents table."""
    return pack(documents(spark, data_dir), tokenizer_definition(TOKENIZER, tokenizer_dir))
