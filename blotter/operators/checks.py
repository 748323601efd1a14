"""Data checks: shapes, allowed code domains and required lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(AssertionError):
    """A data check found violations."""


def domain_violations(df: DataFrame, table_name: str,
                      allowed: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per column and distinct non-null value outside its allowed list,
    with the number of rows holding it. Exact, case-sensitive matching."""
    cols = list(allowed)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("_v")).select("_v.*")
    bad = None
    for c, values in allowed.items():
        cond = (F.col("column_name") == c) & ~F.col("value").isin(list(values))
        bad = cond if bad is None else bad | cond
    return (long.filter(F.col("value").isNotNull() & bad)
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows"))


def fail_if_any(df: DataFrame, message: str) -> None:
    """Raise :class:`CheckFailed` when ``df`` has rows (shows a few of them)."""
    sample = df.limit(5).collect()
    if sample:
        raise CheckFailed(f"{message}: {[r.asDict() for r in sample]}")


def check_columns(df: DataFrame, required: Sequence[str], forbidden: Sequence[str] = ()) -> None:
    """Fail when a required column is missing or a forbidden one is present."""
    missing = [c for c in required if c not in df.columns]
    present = [c for c in forbidden if c in df.columns]
    if missing or present:
        raise CheckFailed(f"missing columns {missing}; forbidden columns present {present}")
