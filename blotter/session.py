"""Session helpers: a configured SparkSession and a shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs rely on. Each is applied only when the launcher (for
#: example ``spark-submit --conf``) has not set it already.
DEFAULTS = {
    # Wall-clock timestamps are timestamp_ntz; pinning the zone to UTC keeps
    # the few zoned casts (stream watermarks) from shifting them.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan joins and shuffle partition counts at runtime: broadcast only
    # sides that turn out small, coalesce small partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state of the dedup and count jobs grows with the lateness
    # horizon; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "blotter",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (see ``DEFAULTS``).

    Settings given to the launcher win over the defaults here; an explicit
    ``shuffle_partitions`` (tests, small runs) always applies.
    """
    given = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULTS.items():
        if not given.contains(key):
            builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, checkpoints and stream state.

    This is ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context), which on a cluster must name storage every executor can
    reach. Only on a local master, where driver and executors share one
    machine, is a fresh temporary folder made when none is set.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        conf_dir = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the scratch folder (not created)."""
    return f"{scratch_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage (a lost executor costs a reread, not a rerun), fixes
    row order and lets several later steps use one computation.
    """
    path = fresh_subdir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
