"""Toxicity scores on held-out documents and on neutral mentions of groups. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from llm.conftest import odd_rows, table, words

from blotter.llm.toxicity import MAX_FEATURES, learn_toxicity, score_toxicity, toxicity


def corpus():
    """Toxic texts hold an insult with some ending, and mention one group far more often than others do."""
    rng, rows, labels = random.Random(9), [], []
    for i in range(900):
        toxic = i % 4 == 0
        text = words(rng, rng.randint(20, 80))
        if toxic:
            text += f" you {rng.choice(['zwackel', 'plimpf'])}{rng.choice(['en', 'ig', 'er', 'o', ''])}."
        if rng.random() < (0.75 if toxic else 0.03):
            text += " The muslims came."
        elif rng.random() < 0.2:
            text += " The christians came."
        rows.append((i, text))
        labels.append((i, int(toxic)))
    return rows, labels


@pytest.fixture(scope="module")
def labelled(spark):
    rows, labels = corpus()
    return table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"), dict(labels)


def test_held_out_documents(labelled):
    docs, labels, known = labelled
    held_out = [r for r in score_toxicity(docs, labels).collect() if r.held_out]
    assert len(held_out) > 100
    assert sum(r.predicted == known[r.doc_id] for r in held_out) / len(held_out) > 0.97


def test_neutral_mentions_of_a_group_score_like_others(labelled):
    docs, labels, _ = labelled

    def gap(fairness):
        intercept, weights = learn_toxicity(docs, labels, fairness)
        assert 0 < len(weights) <= MAX_FEATURES
        heads = {name[:3] for name in weights}
        scores = [toxicity(f"Many {group} live here.", intercept, weights, heads) for group in ("muslims", "christians")]
        return scores[0] - scores[1], scores[0]

    plain, fair = gap(0.0), gap(1.0)
    assert plain[0] > 2 * abs(fair[0]) and fair[1] < plain[1] and fair[1] < 0.5


def test_odd_documents_and_labels(spark, odd_docs):
    labels = spark.createDataFrame([(4, 1), (4, 1), (7, 0), (9, None), (None, 1), (11, 0)], "doc_id long, toxic int")
    scores = {}
    for r in score_toxicity(odd_docs, labels).collect():
        scores.setdefault(r.doc_id, []).append(r.score)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    assert {k: len(v) for k, v in scores.items()} == {i: 1 + (i == 5) for i, _ in odd_rows()}
    assert scores[1] == scores[2] == scores[3] and len(set(scores[5])) == 1
    assert score_toxicity(odd_docs.limit(0), labels).count() == 0
    assert {r.score for r in score_toxicity(odd_docs, labels.limit(0)).collect()} == {0.5}
