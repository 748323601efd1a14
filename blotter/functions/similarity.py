"""Jaro-Winkler string distance.

Spark has no Jaro-Winkler built-in, so the score is a vectorised pandas UDF:
Arrow moves whole batches of candidate pairs to the Python worker, which scores
them together. The characters of a text that equal a given one are the bits of
one integer, so each step matches one character in all pairs of the batch. It is only
ever applied to pairs that survived the cheap equi-join, time and distance
filters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.text import _c


def jaro_winkler_distance(a: str | None, b: str | None, p: float = 0.1,
                          max_prefix: int = 4) -> float | None:
    """``1 - (J + l * p * (1 - J))`` for Jaro similarity ``J``.

    Characters compare case-sensitively; the matching window is
    ``max(len) // 2 - 1`` (at least 0); transpositions are halved without
    flooring; ``l`` is the common prefix length capped at ``max_prefix`` and the
    prefix bonus always applies. Two empty strings score 0, one empty string 1,
    a missing value gives None.
    """
    if a is None or b is None:
        return None
    la, lb = len(a), len(b)
    if la == 0 and lb == 0:
        return 0.0
    if la == 0 or lb == 0:
        return 1.0
    window = max(max(la, lb) // 2 - 1, 0)
    used_b = [False] * lb
    matched_a = []
    for i, ch in enumerate(a):
        lo, hi = max(0, i - window), min(lb, i + window + 1)
        for j in range(lo, hi):
            if not used_b[j] and b[j] == ch:
                used_b[j] = True
                matched_a.append(ch)
                break
    m = len(matched_a)
    if m == 0:
        jaro = 0.0
    else:
        matched_b = [b[j] for j in range(lb) if used_b[j]]
        half_transpositions = sum(x != y for x, y in zip(matched_a, matched_b)) / 2.0
        jaro = (m / la + m / lb + (m - half_transpositions) / m) / 3.0
    prefix = 0
    for x, y in zip(a[:max_prefix], b[:max_prefix]):
        if x != y:
            break
        prefix += 1
    return 1.0 - (jaro + prefix * p * (1.0 - jaro))


#: Longest text whose characters fit the bits of one integer.
MAX_BITS = 64


def _ones(n: np.ndarray) -> np.ndarray:
    """Integers whose lowest ``n`` bits are set, for ``n`` up to ``MAX_BITS``."""
    n = np.minimum(n, MAX_BITS)
    return np.where(n > 0, ~np.uint64(0) >> (MAX_BITS - np.maximum(n, 1)).astype(np.uint64), np.uint64(0))


def _matched(codes: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Each row's taken characters moved to the front, in their order."""
    return np.take_along_axis(codes, np.argsort(~taken, axis=1, kind="stable"), axis=1)


def _batch_distances(a: list[str], b: list[str], p: float = 0.1, max_prefix: int = 4) -> np.ndarray:
    """:func:`jaro_winkler_distance` of all pairs, none longer than ``MAX_BITS`` or empty."""
    la, lb = (np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) for texts in (a, b))
    codes = np.array(a + b, dtype=f"U{MAX_BITS}").view(np.uint32).reshape(-1, MAX_BITS)
    if codes.max(initial=0) < 256:
        codes = codes.astype(np.uint8)
    ca, cb = codes[:len(a)], codes[len(a):]
    window = np.maximum(np.maximum(la, lb) // 2 - 1, 0)
    used, taken = np.zeros(len(a), dtype=np.uint64), np.zeros(ca.shape, dtype=bool)
    for i in range(la.max(initial=0)):
        equal = np.packbits(cb == ca[:, i, None], axis=1, bitorder="little").view("<u8")[:, 0]
        within = _ones(np.minimum(i + window + 1, lb)) & ~_ones(np.maximum(i - window, 0))
        free = np.where(i < la, equal & within & ~used, np.uint64(0))
        used |= free & (~free + np.uint64(1))  # the first free position
        taken[:, i] = free != 0
    place = np.arange(MAX_BITS)
    m = taken.sum(axis=1)
    taken_b = np.unpackbits(used.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
    crossed = ((_matched(ca, taken) != _matched(cb, taken_b)) & (place < m[:, None])).sum(axis=1)
    jaro = np.where(m > 0, (m / la + m / lb + (m - crossed / 2.0) / np.maximum(m, 1)) / 3.0, 0.0)
    same = (ca == cb) & (place < np.minimum(np.minimum(la, lb), max_prefix)[:, None])
    prefix = np.cumprod(same[:, :max_prefix], axis=1).sum(axis=1)
    return 1.0 - (jaro + prefix * p * (1.0 - jaro))


def jaro_winkler_distances(a: pd.Series, b: pd.Series) -> pd.Series:
    """:func:`jaro_winkler_distance` of two columns. Empty and missing texts and
    those longer than ``MAX_BITS`` are scored one by one."""
    sizes = [np.array([len(x) if isinstance(x, str) else 0 for x in s], dtype=np.int64) for s in (a, b)]
    short = np.logical_and.reduce([(n > 0) & (n <= MAX_BITS) for n in sizes])
    out = np.full(len(a), np.nan)
    out[short] = _batch_distances(a[short].tolist(), b[short].tolist())
    for i in np.flatnonzero(~short):
        score = jaro_winkler_distance(*(s.iat[i] if isinstance(s.iat[i], str) else None for s in (a, b)))
        out[i] = np.nan if score is None else score
    return pd.Series(out, index=a.index)


@F.pandas_udf(T.DoubleType())
def _jw_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return jaro_winkler_distances(a, b)


# The score is a pure function, but Catalyst copies a deterministic expression
# into every filter and projection that reads its column, so a gate followed
# by an output column would run the Python scorer twice. Declaring it
# non-deterministic keeps it in one place in the plan.
_jw_once = _jw_udf.asNondeterministic()


def jaro_winkler(a, b) -> Column:
    """Column expression for :func:`jaro_winkler_distance` (prefix weight 0.1)."""
    return _jw_once(_c(a), _c(b))


def _ship_by_value() -> None:
    """Pickle this module's UDF code by value, so executors need no install of
    the package to run it (the helpers are small and self-contained)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
