"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

#: Names that operators use inside; documents may have them as well.
CLASHING = ["node", "digest", "seed", "spans", "later", "n_removed", "component_id", "length", "predicted"]


def table(spark, rows):
    """A documents table with extra columns whose names operators use themselves."""
    schema = "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(i, t, *CLASHING) for i, t in rows], schema)


def words(rng: random.Random, n: int) -> str:
    """Invented words with a line break now and then."""
    return "".join("".join(rng.choice("abcdefghinorstué") for _ in range(rng.randint(1, 9)))
                   + rng.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and white texts, copies, near copies, repeated rows, periodic and long texts."""
    rng = random.Random(4)
    base = words(rng, 300)
    shared = words(rng, 120)
    return [(1, None), (2, ""), (3, " \n\t"), (4, base), (5, base), (5, base), (6, base.replace("a", "b", 1)),
            (7, words(rng, 50) + shared + words(rng, 40)), (8, words(rng, 90) + shared), (9, "x" * 1500),
            (10, "one two"), (11, words(rng, 30_000)), (None, base), (12, base.replace(" ", "\n ")), (13, "🙂é" * 300)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, odd_rows())
