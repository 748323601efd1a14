"""Exact duplicates, found with a two-pass Bloom filter.

Pass one hashes every normalised text to a slot of a bit table and keeps the
slots that were hit more than once. To count the hits it shuffles a slot
number and a count for nearly every row, but no text or digest. Pass two looks
every row up in that filter: a row whose slot was hit once has no copy and
passes straight through; only the rest are shuffled and grouped by their full
digest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import SPACES, documents, id_and_text, settled

#: Slots per row: about 6% of the unique rows share a slot by chance.
SLOTS_PER_ROW = 16
#: Largest filter, in bits (64 MB). It is broadcast, so its size is bounded; a
#: corpus that outgrows it sends more unique rows through the shuffle, with
#: the same result.
MAX_SLOTS = 1 << 29


def normalised_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space."""
    return F.sha2(F.translate(text, SPACES, ""), 256)


def repeated_slots(keys: DataFrame, slots: int) -> DataFrame:
    """Filter of the slots hit more than once: one row (``bucket``, ``bits``) per 32,768 slots."""
    hit = keys.groupBy(slot_of("digest", slots).alias("slot")).count().where("count > 1")
    return (hit.groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))


def slot_of(digest: str, slots: int) -> Column:
    """Slot 1..slots of a digest."""
    return F.pmod(F.xxhash64(digest), F.lit(slots).cast("long")) + 1


def marked_repeats(keys: DataFrame, slots: int) -> DataFrame:
    """Add ``maybe_repeated``: false only where no other row can have the digest."""
    position = F.bitmap_bit_position("slot")
    byte = F.conv(F.hex(F.expr("substring(bits, int(bitmap_bit_position(slot) div 8) + 1, 1)")), 16, 10)
    bit = F.getbit(byte.cast("long"), (position % 8).cast("int"))
    return (keys.withColumn("slot", slot_of("digest", slots))
                .join(F.broadcast(repeated_slots(keys, slots)),
                      F.bitmap_bucket_number("slot") == F.col("bucket"), "left")
                .select(*keys.columns, F.coalesce(bit == 1, F.lit(False)).alias("maybe_repeated")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document of its group that stays.

    Texts are equal when they agree after white space is deleted. The row with
    the longest original text stays, then the one with the smallest id (a null
    id comes last). Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``. Null, empty and all-white texts form one group. Of
    fully repeated rows, which share their id, each is marked kept when their
    id is the one that stays. An empty table gives an empty result.
    """
    keys = settled(id_and_text(docs, id_col, text_col)
                   .select("doc_id", F.length("text").alias("n_chars"),
                           normalised_digest(F.col("text")).alias("digest")), "digests")
    wanted = max(keys.count(), 1) * SLOTS_PER_ROW
    slots = min(MAX_SLOTS, 1 << max(15, math.ceil(math.log2(wanted))))
    marked = marked_repeats(keys, slots)
    alone = marked.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    maybe = marked.where("maybe_repeated")
    first = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    # Written out, so that the join below shuffles both sides afresh and Spark
    # can split a digest that holds a large share of all rows.
    groups = settled(maybe.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
                          .select("digest", F.col("first.doc_id").alias("keep_id"), "group_size"), "groups")
    grouped = maybe.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
    return alone.unionByName(grouped)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates over the whole documents table."""
    return exact_duplicates(documents(spark, data_dir))


DOCUMENT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS digest
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY digest) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, digest AS text_sha256
FROM d WINDOW w AS (PARTITION BY digest ORDER BY n DESC, doc_id)
"""
