"""Event identifiers.

``stable_id`` hashes the attributes that define an event, so equal events get
equal ids on any partitioning without a global window. ``dense_ids`` numbers
distinct keys 1..n for released tables (a hash of a place and a time could be
guessed back) without funnelling rows through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stable_id(*cols) -> Column:
    """128-bit hex id from the JSON of the key columns (nulls included).

    Timestamps are rendered at full precision before hashing, so keys that
    differ in microseconds never collide.
    """
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        name = c if isinstance(c, str) else None
        if name is None:
            raise ValueError("stable_id takes column names")
        parts.append(col.cast("string").alias(name))
    js = F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    return F.substring(F.sha2(js, 256), 1, 32)


def with_dense_id(spark: SparkSession, df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with the dense id of its ``key`` (see :func:`dense_ids`). The rows
    are written once, so that numbering and joining don't compute them twice."""
    from blotter.session import scratch_dir

    scratch_dir(spark)
    rows = df.checkpoint(eager=True)
    return rows.join(dense_ids(spark, rows, key, name), key, "left")


def dense_ids(spark: SparkSession, keys: DataFrame, key: str, name: str) -> DataFrame:
    """Map each distinct ``key`` to an integer 1..n in key order.

    The distinct keys are range-partitioned and sorted (a distributed sort),
    checkpointed so that row positions are stable, and numbered by adding each
    partition's offset, computed from per-partition counts, to the position
    inside the partition. Only the per-partition counts (one row per
    partition) are collected.
    """
    from blotter.session import scratch_dir

    scratch_dir(spark)
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    ordered = distinct.repartitionByRange(F.col(key)).sortWithinPartitions(key)
    pos = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pos = pos.withColumn("_part", F.shiftright(F.col("_mid"), 33)) \
             .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = sorted(pos.groupBy("_part").count().collect())
    offsets, running = [], 0
    for row in counts:
        offsets.append((row["_part"], running))
        running += row["count"]
    schema = T.StructType([T.StructField("_part", T.LongType()), T.StructField("_off", T.LongType())])
    off_df = spark.createDataFrame(offsets, schema)
    return (pos.join(F.broadcast(off_df), "_part")
               .select(key, (F.col("_off") + F.col("_pos") + 1).cast("long").alias(name)))
