"""The Merkle manifest against trees built node by node. All texts are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm.manifest import document_proofs, folded, known_levels, missing_nodes, siblings

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, size string, place string"


def joined(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        nodes = levels[-1]
        levels.append([joined(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)])
    return levels


def proof_of(levels, place):
    proof = []
    for nodes in levels[:-1]:
        run = place - place % 16
        proof.append((nodes[run:place], nodes[place + 1:run + 16]))
        place //= 16
    return proof


def leaf(*values):
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows):
    """``doc_id, leaf, subroot, root, proof, folded root, verified`` of rows that end with the claimed text."""
    sources, out = {}, []
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        trees[name] = levels_of([leaf(*r[:5]) for r in sources[name]])
    top = levels_of([trees[name][-1][0] for name in names])
    for rank, name in enumerate(names):
        for place, row in enumerate(sources[name]):
            proof = proof_of(trees[name], place) + proof_of(top, rank)
            node = leaf(*row[:4], row[5])
            for before, after in proof:
                node = joined(*before, node, *after)
            out.append((row[0], leaf(*row[:5]), trees[name][-1][0], top[-1][0],
                        joined(*(h for pair in proof for side in pair for h in side)), node, node == top[-1][0]))
    return out


def test_proofs_match_trees_built_node_by_node(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["hot", "hot", "hot", *(f"s{k}é" for k in range(40))]), "en", i, f"text {i}") for i in range(1200)]
    rows += [(2000, "alone", None, None, None), (2001, None, "de", 3, "Ü"), (2002, None, "de", 3, ""), (None, "hot", "en", 1, "x"),
             (7000, "hot", "en", 5, "again"), (7000, "hot", "en", 5, "again"), (7000, "", "en", 5, "again")]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    docs = docs.withColumn("claimed", F.when(F.col("doc_id") % 7 == 0, "changed").otherwise(F.col("text")))
    claims = [(*r, "changed" if r[0] is not None and r[0] % 7 == 0 else r[4]) for r in rows]
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r) for r in document_proofs(docs, "claimed").collect()), key=key) == sorted(expected(claims), key=key)
    assert document_proofs(docs.limit(0)).count() == 0
    only = document_proofs(docs.where("doc_id = 2000")).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified


@given(st.integers(1, 700), st.data())
def test_a_run_of_leaves_lacks_exactly_the_missing_nodes(size, data):
    first = data.draw(st.integers(0, size - 1))
    last = data.draw(st.integers(first, min(size - 1, first + 40)))
    levels = levels_of([joined(str(i)) for i in range(size)])
    fetched = {node: levels[node[0]][node[1]] for node in missing_nodes(first, last, size)}
    known, root = known_levels(first, levels[0][first:last + 1], size, dict(fetched))
    assert root == levels[-1][0]
    for place in range(first, last + 1):
        assert folded(levels[0][place], siblings(known, place)) == root
    # Nothing is fetched that the leaves give themselves.
    assert not any(first // 16 ** level <= at <= last // 16 ** level for level, at in fetched)
