"""Quality classifier: a sparse ensemble of rules.

Small regression trees are grown on random parts of a labelled sample; every
path from a root to a node is a rule, a conjunction of thresholds on text
statistics. A logistic model with an L1 penalty then picks a few rules and
weighs them. The model is compiled into one Spark column expression, so
scoring a corpus is a projection over its statistics.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import documents, settled
from blotter.llm.labelled import conjunction, covers, cut_points, held_out, labelled_sample
from blotter.llm.text_stats import text_statistics

#: Documents that score lower are rejected.
THRESHOLD = 0.3


def tree_rules(x: np.ndarray, residual: np.ndarray, cuts: list[np.ndarray], features: np.ndarray,
               depth: int, smallest: int = 8) -> list[tuple]:
    """Paths of one regression tree, each a tuple of ``(feature, above, threshold)``."""
    rules: list[tuple] = []
    nodes = [((), np.arange(len(x)))]
    for _ in range(depth):
        grown = []
        for path, rows in nodes:
            if len(rows) < 2 * smallest:
                continue
            best = (1e-9, None)
            total = residual[rows].sum()
            for feature in features:
                order = np.argsort(x[rows, feature], kind="stable")
                values, sums = x[rows[order], feature], np.cumsum(residual[rows[order]])
                low = np.searchsorted(values, cuts[feature], side="right")
                fits = (low >= smallest) & (len(rows) - low >= smallest)
                if not fits.any():
                    continue
                low, at = low[fits], cuts[feature][fits]
                gain = (sums[low - 1] ** 2 / low + (total - sums[low - 1]) ** 2 / (len(rows) - low)
                        - total ** 2 / len(rows))
                if gain.max() > best[0]:
                    best = (gain.max(), (feature, at[gain.argmax()]))
            if best[1] is None:
                continue
            feature, at = best[1]
            above = x[rows, feature] > at
            for side in (True, False):
                step = path + ((int(feature), side, float(at)),)
                rules.append(step)
                grown.append((step, rows[above == side]))
        nodes = grown
    return rules


def candidate_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, seed: int = 11) -> list[tuple]:
    """Distinct rules of trees fitted in turn to what the earlier trees leave unexplained."""
    rng = np.random.default_rng(seed)
    cuts, score, rules = cut_points(x), np.zeros(len(x)), []
    for _ in range(trees):
        rows = rng.choice(len(x), max(1, len(x) // 2), replace=False)
        features = rng.choice(x.shape[1], max(1, 2 * x.shape[1] // 3), replace=False)
        residual = y - 1 / (1 + np.exp(-score))
        found = tree_rules(x[rows], residual[rows], cuts, features, depth)
        for rule in found:
            on = covers(x, rule)
            score[on] += 0.3 * residual[on].mean() if on.any() else 0.0
        rules += found
    return list(dict.fromkeys(rules))


def lasso_logistic(z: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and sparse weights by accelerated proximal gradient steps."""
    n, weights, intercept = len(z), np.zeros(z.shape[1]), 0.0
    step = 4 * n / (np.linalg.eigvalsh(z.T @ z)[-1] + n)
    ahead, ahead_0, speed = weights.copy(), intercept, 1.0
    for _ in range(steps):
        off = (1 / (1 + np.exp(-np.clip(z @ ahead + ahead_0, -30, 30))) - y) / n
        moved = ahead - step * (z.T @ off)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        moved_0 = ahead_0 - step * off.sum()
        faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
        ahead = moved + (speed - 1) / faster * (moved - weights)
        ahead_0 = moved_0 + (speed - 1) / faster * (moved_0 - intercept)
        weights, intercept, speed = moved, moved_0, faster
    return intercept, weights


def fit_rules(x: np.ndarray, y: np.ndarray, penalty: float = 0.001) -> tuple[float, list[tuple[float, tuple]]]:
    """Intercept and weighted rules. With one class only, or no rows, there are no rules."""
    rate = (y.sum() + 1) / (len(y) + 2)
    if len(np.unique(y)) < 2:
        return float(np.log(rate / (1 - rate))), []
    rules = candidate_rules(x, y)
    if not rules:
        return float(np.log(rate / (1 - rate))), []
    z, first = np.unique(np.column_stack([covers(x, r) for r in rules]), axis=1, return_index=True)
    rules = [rules[i] for i in first]  # one of each group of rules that cover the same rows
    intercept, weights = lasso_logistic(z.astype(float), y, penalty)
    return float(intercept), [(float(w), r) for w, r in zip(weights, rules) if abs(w) > 1e-6]


def score_column(intercept: float, rules: list[tuple[float, tuple]]) -> Column:
    """Probability of good quality as a Spark expression over text statistics."""
    total = F.lit(intercept)
    for weight, tests in rules:
        total = total + F.when(conjunction(tests), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Held-out
    documents are never learnt from. Null and empty texts are scored as texts
    without words. Repeated rows get equal scores; without usable labels
    every document scores one half.
    """
    stats = settled(text_statistics(docs, id_col, text_col), "text-statistics")
    score = score_column(*fit_rules(*labelled_sample(stats, labels)))
    return (stats.select("doc_id", held_out().alias("held_out"), score.alias("score"))
                 .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole documents table."""
    return score_quality(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
