"""The quality score on texts it hasn't seen."""

import random

import numpy as np

from benchmarq.llm import classifier
from benchmarq.llm.queries import quality_scores

SCHEMA = "doc_id long, text string, label string, slots int"


def made_up_texts(n):
    """Invented words; every fifth text is shouted, full of bars, or one word over and over."""
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefghijklmnop", k=pick.randrange(2, 8)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(pick.randrange(5, 80))]
        junk = [" !! ".join(words).upper(), " | ".join(words), f"{words[0]} " * 30]
        rows.append((i, " ".join(words) if i % 5 else pick.choice(junk), "x", 1))
    return rows


def test_held_out_accuracy(spark, tmp_path):
    rows = made_up_texts(900)
    odd = [(1000, None, "x", 1), (1001, "", "x", 1), (1002, " \n", "x", 1), (1003, "word " * 50_000, "x", 1), (1, rows[1][1], "x", 1)]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 > 0)) for i in range(900)] + [(1000, None), (None, 1), (5000, 1), (1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    scores = quality_scores(spark, str(tmp_path)).collect()
    assert len(scores) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scores)
    held = [r for r in scores if r.held_out and r.doc_id < 900]
    assert len(held) > 100 and np.mean([r.predicted == (r.doc_id % 5 > 0) for r in held]) > 0.97
    assert scores == quality_scores(spark, str(tmp_path)).collect()


def test_without_labels(spark):
    documents = spark.createDataFrame(made_up_texts(3), SCHEMA)
    weights = classifier.train(documents, spark.createDataFrame([], "doc_id long, label int"))
    assert [r.score for r in classifier.score(documents, weights).collect()] == [0.5] * 3
    assert classifier.score(documents.limit(0), weights).count() == 0


def test_updates_follow_the_regularised_leader():
    """Each weight minimises the sum of linearised losses and penalties so far."""
    leader, pick = classifier.Leader(rate=0.7, l1=0.1, l2=0.2), np.random.default_rng(1)
    linear, before, rates = np.zeros(4), np.zeros(4), np.zeros(4)
    for _ in range(50):
        values, label = pick.random(4), int(pick.integers(2))
        weights = leader.weights(np.arange(4))
        gradient = (classifier.chance(weights @ values) - label) * values
        leader.learn(np.arange(4), values, label)
        step = (np.sqrt(rates + gradient**2) - np.sqrt(rates)) / 0.7
        linear, before, rates = linear + gradient, before + step * weights, rates + gradient**2
        tried = np.linspace(-5, 5, 20_001)[:, None]
        penalty = 0.1 * np.abs(tried) + (0.2 + (1 + np.sqrt(rates)) / 0.7) * tried**2 / 2
        best = tried[np.argmin((linear - before) * tried + penalty, 0), 0]
        assert np.allclose(best, leader.weights(np.arange(4)), atol=1e-3)
