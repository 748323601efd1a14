"""Ingest: read each raw extract with its declared schema, check its shape and
write typed stage tables that later jobs read; plus CSV and Parquet sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.schemas import RAW_EXTRACTS, TABLES
from blotter.sources.tables import read_declared


def read_extract(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract, failing when a declared column is missing.

    Parquet extracts are projected onto the declared schema (type changes
    fail). CSV extracts are read with the schema itself; ``NA`` and empty
    cells become null and no value is trimmed.
    """
    if fmt == "parquet":
        return read_declared(spark, path, schema)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise ValueError(f"{path}: missing declared columns {missing}")
        return (spark.read.schema(schema).option("header", True).option("nullValue", "NA")
                .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).option("enforceSchema", False).csv(path))
    raise ValueError(f"unsupported format {fmt}")


def read_whole(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet extract with its declared columns checked and first, and any undeclared ones after them."""
    declared = read_declared(spark, path, schema).columns
    df = spark.read.parquet(path)
    return df.select(*declared, *(c for c in df.columns if c not in declared))


def stage_path(stage_dir: str, name: str) -> str:
    """Stage tables are named like the extracts, so a stage folder can be read
    with the same table readers as a raw folder."""
    return f"{stage_dir.rstrip('/')}/{name}.parquet"


def write_stage(df: DataFrame, stage_dir: str, name: str) -> str:
    """Overwrite one stage table (never appends, so a rerun gives the same table)."""
    path = stage_path(stage_dir, name)
    df.write.mode("overwrite").parquet(path)
    return path


def sink_csv(df: DataFrame, path: str) -> str:
    """Write a headered CSV folder (overwriting). Quotes inside values are
    doubled, as RFC 4180 readers expect, and null is an empty field."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    return path


def check_shapes(frames: dict[str, DataFrame], expected: dict[str, tuple[int, int]]) -> None:
    """Fail unless each named extract has the expected number of rows and columns."""
    wrong = []
    for name, shape in expected.items():
        found = (frames[name].count(), len(frames[name].columns)) if name in frames else None
        if found != tuple(shape):
            wrong.append(f"{name}: expected {tuple(shape)}, found {found}")
    if wrong:
        raise ValueError("extracts with the wrong (rows, columns): " + "; ".join(wrong))


def ingest_raw_extracts(spark: SparkSession, root: str, stage_dir: str | None = None, names=RAW_EXTRACTS,
                        expected: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Shape of every raw extract, one row per extract.

    Every extract is opened with its declared schema before anything is
    written, so a missing column fails the run with no new stage table. So does
    an extract whose rows and columns differ from ``expected``, for example
    ``{"complaint_log": (1775, 5)}``; extracts not named there may have any shape. Each
    extract is then written as a typed stage table under ``stage_dir`` (a new
    folder in the shared scratch space when not given), overwriting any
    earlier run. Row counts are read back from the stage tables, one
    partial-aggregated pass each.
    """
    from blotter.session import fresh_subdir

    stage_dir = stage_dir or fresh_subdir(spark, "stage")
    frames = {name: read_whole(spark, f"{root.rstrip('/')}/{name}.parquet", TABLES[name]) for name in names}
    check_shapes(frames, expected or {})
    for name, df in frames.items():
        write_stage(df, stage_dir, name)
    counts = None
    for name in frames:
        df = spark.read.parquet(stage_path(stage_dir, name))
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


#: Reference SQL (DuckDB) for ``ingest_raw_extracts``: the shape of each extract.
INGEST_RAW_EXTRACTS_SQL = """
SELECT 'dispatch_calls' AS table_name, count(*) AS row_count, 10 AS column_count FROM dispatch_calls
UNION ALL SELECT 'arrest_charges', count(*), 8 FROM arrest_charges
UNION ALL SELECT 'traffic_citations', count(*), 11 FROM traffic_citations
UNION ALL SELECT 'force_incidents', count(*), 13 FROM force_incidents
UNION ALL SELECT 'deadly_force_log', count(*), 6 FROM deadly_force_log
UNION ALL SELECT 'jail_bookings', count(*), 6 FROM jail_bookings
UNION ALL SELECT 'complaint_log', count(*), 5 FROM complaint_log
"""
