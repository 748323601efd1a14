"""Quality rules: a learned decision list.

Rules that describe bad documents are learnt one after another. Each is grown
on two thirds of the labelled sample, threshold by threshold, pruned on the
remaining third, and accepted while it stays precise; the documents it covers
are then set aside. The accepted rules become one ordered ``CASE WHEN``
expression.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import documents, settled
from blotter.llm.labelled import conjunction, covers, cut_points, labelled_sample
from blotter.llm.text_stats import text_statistics

#: A text with fewer words always fails.
MIN_WORDS = 50
#: So does one with a larger share of repeated words, in percent.
MAX_REPEAT_PERCENT = 50
#: A rule must be right on this share of the pruning rows that it covers.
MIN_PRECISION = 0.9


def grown_rule(x: np.ndarray, bad: np.ndarray, cuts: list[np.ndarray], longest: int = 4) -> tuple:
    """Add the test with the largest information gain until only bad rows are covered."""
    tests: tuple = ()
    rows = np.arange(len(x))
    while len(tests) < longest and not bad[rows].all():
        n, hits = len(rows), int(bad[rows].sum())
        if not hits:
            break
        best = (1e-9, None)
        for feature, at in enumerate(cuts):
            order = np.argsort(x[rows, feature], kind="stable")
            values, below = x[rows[order], feature], np.r_[0, np.cumsum(bad[rows[order]])]
            low = np.searchsorted(values, at, side="right")
            for above, covered, right in ((False, low, below[low]), (True, n - low, hits - below[low])):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(right > 0, right * (np.log(right / covered) - math.log(hits / n)), 0)
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), (feature, above, float(at[gain.argmax()])))
        if best[1] is None:
            break
        tests += (best[1],)
        rows = rows[covers(x[rows], (best[1],))]
    return tests


def pruned_rule(tests: tuple, x: np.ndarray, bad: np.ndarray) -> tuple[tuple, float]:
    """The start of the rule that separates the pruning rows best, and its precision there."""
    best = (-1.0, tests, 0.0)
    for size in range(1, len(tests) + 1):
        on = covers(x, tests[:size])
        hits, misses = int((on & bad).sum()), int((on & ~bad).sum())
        worth = (hits - misses) / (hits + misses) if on.any() else -1.0
        if worth > best[0]:
            best = (worth, tests[:size], hits / (hits + misses))
    return best[1], best[2]


def learn_rules(x: np.ndarray, quality: np.ndarray, most: int = 25, seed: int = 5) -> list[tuple]:
    """Ordered rules for bad documents; none when the sample has no bad rows."""
    rng = np.random.default_rng(seed)
    bad, rules = quality == 0, []
    while len(rules) < most and bad.sum() >= 3:
        part = rng.permutation(len(x))
        grow, prune = part[: 2 * len(x) // 3], part[2 * len(x) // 3:]
        tests = grown_rule(x[grow], bad[grow], cut_points(x[grow]))
        if not tests:
            break
        tests, precision = pruned_rule(tests, x[prune], bad[prune])
        if precision < MIN_PRECISION:
            break
        rules.append(tests)
        left = ~covers(x, tests)
        x, bad = x[left], bad[left]
    return rules


def verdict(rules: list[tuple]) -> Column:
    """The decision list as an ordered conditional: false at the first rule that covers the text."""
    out = F
    for tests in rules:
        out = out.when(conjunction(tests), F.lit(False))
    return out.otherwise(F.lit(True)) if rules else F.lit(True)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Word and repetition counts of every document, and whether it is kept.

    ``base_failed`` marks texts under ``MIN_WORDS`` words or with over
    ``MAX_REPEAT_PERCENT`` percent repeated words; others are kept unless the
    learned list rejects them. Null and empty texts have zero counts and
    fail. Repeated rows get equal results.
    """
    stats = settled(text_statistics(docs, id_col, text_col), "text-statistics")
    rules = learn_rules(*labelled_sample(stats, labels))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over the whole documents table."""
    return apply_quality_rules(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
