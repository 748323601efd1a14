"""Comparison helpers for query results."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def _norm(v, digits: int = 6):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalised(rows, digits: int = 6) -> list[tuple]:
    """Rows in one order, whatever the last digits of their numbers."""
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows),
                  key=lambda r: _sort_key(tuple(_norm(v) for v in r)))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=5e-7)
    return a == b


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same_rows(df, sql: str, folder: str) -> None:
    rel = duckdb_over(folder).sql(sql)
    assert rel.columns == df.columns
    got, want = normalised(df.collect(), 12), normalised(rel.fetchall(), 12)
    assert len(got) == len(want)
    different = [(a, b) for a, b in zip(got, want) if not all(map(_same, a, b))]
    assert not different


def most_rows(df) -> int:
    """The most rows that any step of ``df`` puts out when it runs."""
    df.collect()
    found, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        metric = node.metrics().get("numOutputRows")
        found = max(found, metric.get().value() if metric.isDefined() else 0)
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found
