"""Near-duplicate documents by SimHash, with covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint. To find all pairs that differ in at most
``radius`` bits, each bit position is given a nonzero vector of ``radius + 1``
bits, and for each nonzero mask vector one table keeps the positions whose
vector has an odd product with it. Up to ``radius`` differing positions never
span the whole vector space, so some mask is orthogonal to all of them: in
that table the two fingerprints agree. No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from blotter.llm.common import documents, id_and_text, settled
from blotter.operators.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
#: Fingerprints in a bucket above which it is divided by a second set of masks.
LARGE_BUCKET = 2_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles (repeats included), ASCII letters lower-cased.

    A bit is set when it is set in more than half the shingle hashes. A text
    with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 1 << 14):
        bits = np.unpackbits(hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                         ["doc_id", "print"])


def covering_masks(radius: int, seed: int) -> list[int]:
    """The ``2 ** (radius + 1) - 1`` bit masks that cover the radius, as signed 64-bit integers."""
    vectors = np.arange(64) % ((2 << radius) - 1) + 1
    np.random.default_rng(seed).shuffle(vectors)
    masks = []
    for against in range(1, 2 << radius):
        odd = np.array([(int(v) & against).bit_count() & 1 for v in vectors], dtype=np.uint8)
        masks.append(int(np.packbits(odd, bitorder="little").view("<i8")[0]))
    return masks


def _keyed(rows: DataFrame, masks: list[int]) -> DataFrame:
    """One row per table: ``table`` and ``key``, on top of the table and the bits kept so far."""
    def entry(i: int, mask: int) -> Column:
        kept = F.col("kept").bitwiseOR(F.lit(mask))
        return F.struct((F.col("table") * len(masks) + i).alias("table"), kept.alias("kept"),
                        F.col("print").bitwiseAND(kept).alias("key"))

    return (rows.withColumn("e", F.explode(F.array(*(entry(i, m) for i, m in enumerate(masks)))))
                .select("print", "node", "e.table", "e.kept", "e.key"))


def _links(radius: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each bucket, links that connect what lies within the radius; at most one per fingerprint."""
    for batch in batches:
        a, b = [], []
        for members in batch["members"]:
            prints = np.array([m["print"] for m in members], dtype=np.int64).view(np.uint64)
            nodes = np.array([m["node"] for m in members], dtype=np.int64)
            left, reached = np.arange(1, len(prints)), [0]
            while len(left):
                if not reached:
                    reached, left = [left[0]], left[1:]
                at = reached.pop()
                near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
                found = left[near]
                a += [nodes[at]] * len(found)
                b += nodes[found].tolist()
                reached += found.tolist()
                left = left[~near]
        yield pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": np.array(b, dtype=np.int64)})


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of distinct fingerprints (``print``, ``node``).

    All fingerprints within the radius of each other end up connected. A large
    bucket is divided by a second set of masks within the bits that its members
    don't share yet: no pair is lost, and at most some 2 ** 15 fingerprints can
    agree on the bits of both sets, so no task gathers more than that.
    """
    start = prints.select("print", "node", F.lit(0).alias("table"), F.lit(0).cast("long").alias("kept"))
    keyed = _keyed(start, covering_masks(radius, seed=1))
    sizes = settled(keyed.groupBy("table", "key").count().where("count > 1"), "bucket-sizes")
    shared = settled(keyed.join(sizes, ["table", "key"]), "buckets")
    large = _keyed(shared.where(F.col("count") > LARGE_BUCKET), covering_masks(radius, seed=2))
    buckets = (shared.where(F.col("count") <= LARGE_BUCKET).withColumn("divided", F.lit(False)).drop("count")
               .unionByName(large.withColumn("divided", F.lit(True)))
               .groupBy("divided", "table", "key").agg(F.collect_list(F.struct("print", "node")).alias("members"))
               .where(F.size("members") > 1))
    return buckets.select("members").mapInPandas(partial(_links, radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    a component is named after the smallest id that can be reached. Null, empty
    and all-white texts have fingerprint 0 and are linked like others. A row
    with a null id keeps its fingerprint and gets the component of equal
    fingerprints. Repeated rows get equal results.
    """
    prints = settled(id_and_text(docs, id_col, text_col)
                     .mapInArrow(partial(_fingerprints, shingle_words), "doc_id long, print long"), "fingerprints")
    classes = settled(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "classes")
    found = connected_components(near_links(classes.where("node is not null"), radius))
    named = settled(classes.join(found, "node", "left")
                    .select("print", F.coalesce("component", "node").alias("component_id")), "components")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates over the whole documents table."""
    return near_duplicates(documents(spark, data_dir))
