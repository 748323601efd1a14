"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import settled


def _hung_on(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Give each edge ``(u, v)`` the lowest node known for ``u``."""
    return edges.join(settled(lowest, "lowest"), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``) to the smallest node it can reach.

    Two steps alternate: every node hangs its larger neighbours on the lowest
    one, then its smaller neighbours. Each round shortens all paths, so few
    rounds suffice, and the edges never outgrow the input. Lowest neighbours
    come from map-side minima joined back, so a node with very many
    neighbours is not gathered in one task. Returns ``node`` and
    ``component``; nodes without an edge to another node are left out.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return settled(pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                       .distinct(), "edges")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    pairs = tidy(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
    before, now = None, state(pairs)
    while now[0] and now != before:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        pairs = tidy(_hung_on(both, lowest).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")))
        lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
        hung = _hung_on(pairs, lowest)
        pairs = tidy(hung.select(F.col("v").alias("u"), F.col("low").alias("v"))
                     .unionByName(hung.select("u", F.col("low").alias("v"))))
        before, now = now, state(pairs)
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
