"""Typed access to the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def read_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table and project it onto its declared schema.

    Columns are selected by name, so a missing column fails here and only the
    declared columns reach the scan (pruning). A column stored with another
    type fails too: silently casting would hide an upstream change.
    """
    df = spark.read.parquet(path)
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"{path}: missing declared columns {missing}")
    wrong = [f.name for f in schema.fields if actual[f.name] != f.dataType]
    if wrong:
        raise SchemaMismatch(
            f"{path}: columns {wrong} have types "
            f"{[actual[c].simpleString() for c in wrong]}, expected "
            f"{[schema[c].dataType.simpleString() for c in wrong]}")
    return df.select(*[F.col(f.name) for f in schema.fields])


class Sources:
    """Lazily opened tables of one folder holding ``<name>.parquet`` files.

    Each property is a fresh, unexecuted DataFrame; Catalyst prunes columns and
    pushes filters into the Parquet scan for whatever the job uses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_declared(self.spark, self.path(name), TABLES[name])

    @property
    def dispatch_calls(self) -> DataFrame:
        return self.table("dispatch_calls")

    @property
    def arrest_charges(self) -> DataFrame:
        return self.table("arrest_charges")

    @property
    def traffic_citations(self) -> DataFrame:
        return self.table("traffic_citations")

    @property
    def force_incidents(self) -> DataFrame:
        return self.table("force_incidents")

    @property
    def deadly_force_log(self) -> DataFrame:
        return self.table("deadly_force_log")

    @property
    def jail_bookings(self) -> DataFrame:
        return self.table("jail_bookings")

    @property
    def complaint_log(self) -> DataFrame:
        return self.table("complaint_log")

    @property
    def address_geocodes(self) -> DataFrame:
        return self.table("address_geocodes")

    @property
    def recode_lists(self) -> DataFrame:
        # Rows equal in (list_name, code, code2) are copies: keep one so that a
        # lookup never fans out.
        return self.table("recode_lists").dropDuplicates(["list_name", "code", "code2"])

    @property
    def address_rules(self) -> DataFrame:
        return self.table("address_rules")

    @property
    def area_estimates(self) -> DataFrame:
        return self.table("area_estimates")

    @property
    def area_labels(self) -> DataFrame:
        return self.table("area_labels")

    @property
    def force_review_labels(self) -> DataFrame:
        return self.table("force_review_labels")

    def code_list(self, list_name: str) -> DataFrame:
        """One hand-made code list."""
        return self.recode_lists.filter(F.col("list_name") == list_name)
