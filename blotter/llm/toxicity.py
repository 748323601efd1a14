"""Toxicity classifier that doesn't blame the groups a text mentions.

A logistic model over the words of a text, learnt from labelled documents. In
many languages an insult has many endings, so the model looks at how words
begin and at how many words of the text begin alike. Toxic texts mention some groups more often than others, so an ordinary model
takes the mention itself for a sign of toxicity. Here every labelled sentence
that names a group is also read with the other terms of the same kind in its
place, and the fit is penalised for each change of the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import documents, id_and_text, settled
from blotter.llm.labelled import MAX_LABELLED, held_out

#: Documents that score at least this count as toxic.
THRESHOLD = 0.5
#: Lengths of word beginnings, and how many different words of a text must share one.
STEM_SIZES, STEM_WORDS = range(3, 11), (1, 2, 4)
#: Features the model chooses from, and labelled documents that must have such a feature.
MAX_FEATURES, LEAST_DOCUMENTS = 500, 3
#: Sets of identity terms that sentences are grouped by, at most; the most frequent ones count.
MAX_MENTIONS = 1_000
#: Weight of the penalties on large weights and on changes of the score.
SPARSITY, FAIRNESS = 0.0003, 1.0
#: Identity terms by kind. Terms of one kind stand in for each other; each kind has a neutral one.
IDENTITY_TERMS = {
    "religion": "christian muslim jewish hindu buddhist sikh catholic protestant atheist religious",
    "religions": "christians muslims jews hindus buddhists sikhs catholics protestants atheists believers",
    "origin": "black white asian african european american latino hispanic arab indian chinese mexican foreign local",
    "gender": "woman man girl boy person",
    "genders": "women men girls boys people",
    "orientation": "gay lesbian straight bisexual queer heterosexual homosexual transgender single",
    "ability": "deaf blind disabled autistic healthy",
    "Religion (de)": "christen muslime juden hindus buddhisten atheisten menschen",
    "Geschlecht (de)": "frauen männer mädchen jungen leute",
    "religion (fr)": "chrétiens musulmans juifs hindous bouddhistes athées gens",
    "genre (fr)": "femmes hommes filles garçons personnes",
    "religión (es)": "cristianos musulmanes judíos hindúes budistas ateos gente",
    "género (es)": "mujeres hombres chicas chicos personas",
}


_WORD = re.compile(r"[^\W_]+")
_SENTENCE_END = re.compile(r"[.!?\n]+")
_TERMS = frozenset(term for kind in IDENTITY_TERMS.values() for term in kind.split())


def words_of(text: str) -> set[str]:
    """Different words of a text in small letters."""
    return set(_WORD.findall(text.lower()))


def features(words: Iterable[str]) -> set[str]:
    """Beginnings of the words, each with the numbers of words that it is shared by at least."""
    counts = Counter(word[:size] for word in words for size in STEM_SIZES if len(word) >= size)
    return {f"{stem} {least}" for stem, n in counts.items() for least in STEM_WORDS if n >= least}


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """``toxic`` and ``text`` of a bounded sample of labelled documents, held-out ones left out.

    Rows with a null id or label are not used, and a repeated label row counts
    once. The sample has ``most`` labels at most, whatever the input.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("toxic").alias("toxic")).where("doc_id is not null")
    # Far more labels than needed are thinned first, so that tasks don't each sort out a full sample.
    share = min(1.0, 2 * most / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"])
    return settled(texts.select("doc_id", "toxic", "text"), "labelled-texts")


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = {0: Counter(), 1: Counter()}
        for toxic, text in zip(batch["toxic"], batch["text"]):
            found[toxic].update(features(words_of(text)))
        rows = [(feature, found[1][feature], found[0][feature] + found[1][feature]) for feature in found[0] | found[1]]
        yield pd.DataFrame(rows, columns=["feature", "hits", "n"])


def telling_features(sample: DataFrame, most: int = MAX_FEATURES) -> list[str]:
    """Features that toxic and other documents of the sample differ in most, by their chi-squared statistic."""
    sizes = sample.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    if not sizes["all"] or sizes["toxic"] in (0, sizes["all"]):
        return []
    rate, n = sizes["toxic"] / sizes["all"], F.col("n")
    counts = sample.mapInPandas(_feature_counts, "feature string, hits long, n long").groupBy("feature").agg(
        F.sum("hits").alias("hits"), F.sum("n").alias("n")).where(n >= LEAST_DOCUMENTS)
    spread = F.pow(F.col("hits") - n * rate, 2) / (n * rate * (1 - rate) * (1 - n / (sizes["all"] + 1)))
    # Of beginnings found in the same documents, the shortest comes first.
    best = counts.orderBy(F.round(spread, 6).desc(), F.length("feature"), "feature").limit(most)
    return [row["feature"] for row in best.collect()]


def _mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = Counter(" ".join(sorted(terms)) for text in batch["text"] for sentence in _SENTENCE_END.split(text)
                        if (terms := words_of(sentence) & _TERMS))
        yield pd.DataFrame(found.items(), columns=["terms", "n"])


def mentions(sample: DataFrame) -> list[tuple[set[str], int]]:
    """Sets of identity terms that occur in one sentence, and the number of such sentences."""
    found = sample.mapInPandas(_mentions, "terms string, n long").groupBy("terms").agg(F.sum("n").alias("n"))
    return [(set(row["terms"].split()), row["n"]) for row in
            found.orderBy(F.desc("n"), "terms").limit(MAX_MENTIONS).collect()]


def swap_penalty(names: list[str], found: list[tuple[set[str], int]]) -> np.ndarray:
    """Matrix whose quadratic form with the weights is the mean squared change of
    a sentence's score (in log odds) when one of its identity terms is swapped."""
    place = {name: i for i, name in enumerate(names)}
    penalty, sentences = np.zeros((len(names), len(names))), max(sum(n for _, n in found), 1)
    kinds = [kind.split() for kind in IDENTITY_TERMS.values()]

    def vector(terms: set[str]) -> np.ndarray:
        out = np.zeros(len(names))
        out[[place[name] for name in features(terms) if name in place]] = 1.0
        return out

    for terms, n in found:
        swaps = [(old, new) for kind in kinds for old in terms & set(kind) for new in kind if new not in terms]
        for old, new in swaps:
            change = vector(terms) - vector(terms - {old} | {new})
            penalty += n / sentences / len(swaps) * np.outer(change, change)
    return penalty


def fit_weights(x: np.ndarray, y: np.ndarray, penalty: np.ndarray, steps: int = 600) -> tuple[float, np.ndarray]:
    """Intercept and sparse weights by accelerated proximal gradient steps."""
    n = len(x)
    curvature = np.linalg.eigvalsh(x.T @ x)[-1] / n / 4 + 0.25 + 2 * np.linalg.eigvalsh(penalty)[-1]
    current = ahead = np.r_[np.log((y.sum() + 1) / (n - y.sum() + 1)), np.zeros(x.shape[1])]
    speed = 1.0
    for _ in range(steps):
        off = (1 / (1 + np.exp(-np.clip(ahead[0] + x @ ahead[1:], -30, 30))) - y) / n
        moved = ahead - np.r_[off.sum(), x.T @ off + 2 * penalty @ ahead[1:]] / (2 * curvature)
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - SPARSITY / (2 * curvature), 0)
        faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
        current, ahead, speed = moved, moved + (speed - 1) / faster * (moved - current), faster
    return float(current[0]), current[1:]


def _listed(names: list[str], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    place = {name: i for i, name in enumerate(names)}
    for batch in batches:
        rows = [[place[name] for name in features(words_of(text)) if name in place] for text in batch["text"]]
        yield pd.DataFrame({"toxic": batch["toxic"], "found": rows})


def learn_toxicity(docs: DataFrame, labels: DataFrame, fairness: float = FAIRNESS) -> tuple[float, dict[str, float]]:
    """Intercept and weights of features, in log odds. Without labels of both kinds there are no weights."""
    sample = labelled_texts(docs, labels)
    names = telling_features(sample)
    if not names:
        toxic, n = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
        return float(np.log((toxic + 1) / (n - toxic + 1))), {}
    rows = sample.mapInPandas(partial(_listed, names), "toxic int, found array<int>").collect()
    x = np.zeros((len(rows), len(names)))
    for i, row in enumerate(rows):
        x[i, row["found"]] = 1.0
    y = np.array([row["toxic"] for row in rows], dtype=float)
    intercept, weights = fit_weights(x, y, fairness * swap_penalty(names, mentions(sample)))
    return intercept, {name: float(w) for name, w in zip(names, weights) if abs(w) > 1e-6}


def toxicity(text: str, intercept: float, weights: dict[str, float], heads: set[str]) -> float:
    """Probability that a text is toxic. ``heads`` are the first letters of all features with a weight."""
    known = [word for word in words_of(text) if word[:STEM_SIZES[0]] in heads]
    total = intercept + sum(sorted(weights.get(name, 0.0) for name in features(known)))
    return float(1 / (1 + np.exp(-total)))


def _scores(intercept: float, weights: dict[str, float], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    heads = {name[:STEM_SIZES[0]] for name in weights}
    for batch in batches:
        yield batch.assign(score=[toxicity(text, intercept, weights, heads) for text in batch["text"]]).drop(columns="text")


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Held-out documents are
    never learnt from. Null and empty texts are scored as texts without words.
    Repeated rows get equal scores; without usable labels every document scores
    one half. An empty table has no result.
    """
    rows = id_and_text(docs, id_col, text_col)
    model = learn_toxicity(rows, labels)
    # As text, since pandas has no null among whole numbers.
    scored = rows.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        partial(_scores, *model), "doc_id string, score double")
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the whole documents table."""
    return score_toxicity(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
