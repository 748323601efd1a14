"""The labelled sample that the quality models learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.text_stats import shares

#: Labelled documents a model is fitted on at most. The sample is drawn by a
#: hash of the id, so it is the same on every run. Scoring always covers all
#: documents.
MAX_LABELLED = 10_000
#: One document in so many is held out of every fit.
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(stats: DataFrame, labels: DataFrame,
                    max_labelled: int = MAX_LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and 0/1 quality labels of a bounded sample, held-out rows left out.

    Rows with a null id or label are not used, and a repeated label row counts
    once. The sample has ``max_labelled`` rows at most, whatever the input.
    """
    known = (labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min("quality").alias("quality")))
    # Far more labels than needed are thinned first, so that tasks don't each send a full sample to the driver.
    share = min(1.0, 2 * max_labelled / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (stats.where(~held_out()).select("doc_id", *(c.alias(n) for n, c in shares().items()))
            .join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).toPandas())
    return rows[list(shares())].to_numpy(dtype=float), rows["quality"].to_numpy(dtype=float)


def condition(feature: int, above: bool, threshold: float) -> Column:
    """The Spark form of one threshold test on a feature."""
    value = list(shares().values())[feature]
    return value > F.lit(float(threshold)) if above else value <= F.lit(float(threshold))


def conjunction(tests) -> Column:
    """All tests of a rule together."""
    tests = [condition(*test) for test in tests]
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out


def covers(x: np.ndarray, tests) -> np.ndarray:
    """Rows of ``x`` on which every test holds."""
    out = np.ones(len(x), dtype=bool)
    for feature, above, threshold in tests:
        out &= (x[:, feature] > threshold) == above
    return out


def cut_points(x: np.ndarray, most: int = 40) -> list[np.ndarray]:
    """Candidate thresholds of each feature: midpoints between its quantiles."""
    points = []
    for column in x.T:
        levels = np.unique(np.quantile(column, np.linspace(0, 1, most + 1)))
        points.append((levels[1:] + levels[:-1]) / 2)
    return points
