"""Merkle manifest of a documents table, with a proof for every document.

Every document is a leaf, the leaves of a source form a tree, and the roots of
the sources form another one. Nodes are joined in runs of ``RUN``. A document
is checked against the root of the dataset with the hashes beside its path.

Proofs are made for blocks of neighbouring leaves at a time (an octopus
multiproof): a block works out which nodes it lacks for all of its proofs
together, fetches each once, computes the nodes that its leaves share itself,
and reads the single proofs off the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import settled
from blotter.operators.ordered import row_places
from blotter.operators.rates import attach_scalars

#: Neighbouring nodes that are hashed into one.
RUN = 16
#: Levels that a block of leaves computes itself, and so the leaves in it.
BLOCK_LEVELS = 2
BLOCK = RUN ** BLOCK_LEVELS
#: Key of the tree of sources. Those of sources are empty or start with ``=``.
TOP = "top"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*values: Column) -> Column:
    """Hash of a document: each value with its length in bytes, or ``-`` if it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def digest(*hashes: str) -> str:
    """Hash of nodes, given as text."""
    return sha256("".join(hashes).encode()).hexdigest()


def missing_nodes(first: int, last: int, size: int) -> Iterator[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the leaves ``first`` to
    ``last`` of a tree of ``size`` leaves, give all of their proofs."""
    level = 0
    while size > 1:
        start, end = first - first % RUN, min(last - last % RUN + RUN, size)
        yield from ((level, place) for place in (*range(start, first), *range(last + 1, end)))
        first, last, size, level = first // RUN, last // RUN, -(-size // RUN), level + 1


def known_levels(first: int, leaves: list[str], size: int, fetched: dict[tuple[int, int], str]) -> tuple[list, str]:
    """All runs on the way from the leaves to the root, level by level as the
    place of the first node and the nodes, and the root."""
    levels, nodes = [], leaves
    while size > 1:
        last, level = first + len(nodes) - 1, len(levels)
        start, end = first - first % RUN, min(last - last % RUN + RUN, size)
        nodes = [*(fetched[level, p] for p in range(start, first)), *nodes,
                 *(fetched[level, p] for p in range(last + 1, end))]
        levels.append((start, nodes))
        nodes = [digest(*nodes[i:i + RUN]) for i in range(0, len(nodes), RUN)]
        first, size = start // RUN, -(-size // RUN)
    return levels, nodes[0]


def siblings(levels: list, place: int) -> list[tuple[str, str]]:
    """The proof of one leaf: at each level the hashes before and after its path, joined."""
    proof = []
    for start, nodes in levels:
        at = place - start
        run = at - at % RUN
        proof.append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + RUN])))
        place //= RUN
    return proof


def folded(leaf: str, proof: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its proof."""
    return reduce(lambda node, beside: digest(beside[0], node, beside[1]), proof, leaf)


def _wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(b.tree, b.block, tree, *node) for b in batch.itertuples() for tree, run in (
            (b.tree, (b.block * BLOCK, min(b.block * BLOCK + BLOCK, b.size) - 1, b.size)), (TOP, (b.rank, b.rank, b.trees)))
            for node in missing_nodes(*run)]
        yield pd.DataFrame(rows, columns=["tree", "block", "of_tree", "level", "place"])


def _proofs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    for batch in batches:
        for b in batch.itertuples():
            own, top = {}, {}
            for node in b.fetched if b.fetched is not None else ():
                (top if node["of_tree"] == TOP else own)[node["level"], node["place"]] = node["hash"]
            leaves = sorted(b.leaves, key=lambda leaf: leaf["place"])
            first = b.block * BLOCK
            levels, subroot = known_levels(first, [leaf["leaf"] for leaf in leaves], b.size, own)
            top_levels, root = known_levels(b.rank, [subroot], b.trees, top)
            above, rows = siblings(top_levels, b.rank), []
            for leaf in leaves:
                proof = siblings(levels, leaf["place"]) + above
                found = folded(leaf["claimed"], proof)
                rows.append((leaf["doc_id"], leaf["leaf"], subroot, root, digest(*(h for pair in proof for h in pair)),
                             found, found == root))
            out = pd.DataFrame(rows, columns=columns)
            yield out.astype({"doc_id": "object"})


def inner_nodes(leaves: DataFrame) -> list[DataFrame]:
    """The nodes above ``leaves`` (``tree``, ``size``, ``place``, ``hash``), one table per level.
    ``size`` is the number of nodes that the tree has at the level; a single one is its root."""
    levels, nodes = [], leaves
    while True:
        run = F.array_sort(F.collect_list(F.struct("place", "hash")))
        above = nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / RUN).alias("run")).agg(
            F.sha2(F.array_join(F.transform(run, lambda node: node["hash"]), ""), 256).alias("hash"))
        nodes = settled(above.select("tree", F.ceil(F.col("size") / RUN).alias("size"), F.col("run").alias("place"), "hash"),
                        "nodes")
        if nodes.isEmpty():
            return levels
        levels.append(nodes)


def document_proofs(docs: DataFrame, claimed_text: str = "text") -> DataFrame:
    """The place of every document in the manifest, and a check of what is claimed to be its text.

    ``docs`` has the columns ``FIELDS``. Leaves of a source are ordered by
    ``doc_id`` (null first; ties by hash), sources by name (null first).
    Returns per document ``doc_id``, ``leaf``, ``subroot`` (of its source),
    ``root`` (of the dataset), ``proof_sha256`` (of the hashes beside its path),
    ``folded_root`` (from its proof and the leaf with ``claimed_text``) and
    whether it was ``verified``, so whether the two roots agree. Repeated rows
    are leaves of their own. An empty table has no result.
    """
    fields = [F.col(name) for name in FIELDS]
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = settled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf_hash(*fields).alias("leaf"),
                                 leaf_hash(*fields[:-1], F.col(claimed_text)).alias("claimed")), "leaves")
    # Repeated rows are told apart, so that very many of them don't share a place in the order.
    order = [F.col("doc_id"), F.col("leaf"), F.col("_line")]
    leaves = row_places(leaves.withColumn("_line", F.monotonically_increasing_id()), ["tree"], order, "place").drop("_line")
    sizes = settled(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "tree-sizes")
    leaves = settled(leaves.join(sizes, "tree"), "placed-leaves")
    levels = inner_nodes(leaves.select("tree", "size", "place", F.col("leaf").alias("hash")))

    def named(nodes: DataFrame, level: int) -> DataFrame:
        return nodes.withColumn("level", F.lit(level))

    roots = reduce(DataFrame.unionByName, levels, leaves.select("tree", "size", "place", F.col("leaf").alias("hash")))
    roots = row_places(roots.where("size = 1").select("tree", "hash"), [], [F.col("tree")], "rank")
    roots = settled(attach_scalars(roots, sizes.agg(F.count(F.lit(1)).alias("trees"))), "subroots")
    top = roots.select(F.lit(TOP).alias("tree"), F.col("trees").alias("size"), F.col("rank").alias("place"), "hash")
    nodes = [*(named(nodes, i) for i, nodes in enumerate(levels, 1) if i >= BLOCK_LEVELS),
             *(named(nodes, i) for i, nodes in enumerate([top, *inner_nodes(top)]))]
    nodes = reduce(DataFrame.unionByName, nodes).select(F.col("tree").alias("of_tree"), "level", "place", "hash")

    blocks = leaves.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.collect_list(F.struct("place", "doc_id", "leaf", "claimed")).alias("leaves"))
    wanted = sizes.join(roots.select("tree", "rank", "trees"), "tree").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / BLOCK))))
    fetched = wanted.mapInPandas(_wanted, "tree string, block long, of_tree string, level int, place long").join(
        nodes, ["of_tree", "level", "place"]).groupBy("tree", "block").agg(
        F.collect_list(F.struct("of_tree", "level", "place", "hash")).alias("fetched"))
    ready = blocks.join(settled(wanted.select("tree", "block", "rank", "trees").join(fetched, ["tree", "block"], "left"),
                                "fetched-nodes"), ["tree", "block"])
    return ready.mapInPandas(_proofs, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                      "folded_root string, verified boolean")
