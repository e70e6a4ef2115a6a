"""The additive quality model finds held-out poor texts, and its tables are sums that can be read."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from matchflow.llm import additive_quality as quality

from .conftest import prose


def made_up(rng: random.Random, i: int) -> tuple[int, str, int]:
    """Made up for the test: good prose, or menus, shouting and one repeated line."""
    good = prose(rng, rng.randrange(20, 200))
    poor = [" | ".join(good.split()), good.upper().replace(" ", "!! "), "\n".join([" ".join(good.split()[:6])] * 12)]
    label = int(i % 4 > 0)
    return i, good if label else rng.choice(poor), label


def test_held_out_texts(spark):
    rng = random.Random(3)
    rows = [made_up(rng, i) for i in range(800)]
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, label string").repartition(4)
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i % 5] + [(1, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    held_out = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 5 == 0]
    assert len(scores) == 800 and np.mean(held_out) > 0.97


def test_interactions_are_learnt():
    """Neither column says anything alone: the label is whether exactly one of them is high."""
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.4)).astype(float)
    model = quality.fit_tables(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) >= 0.5) == labels[3000:]).mean() > 0.9
    assert model.pairs[0][:2] == (0, 1)


def test_measures_of_odd_texts(docs, texts):
    """Each text's measures are its own, whatever lies beside it; null and blank texts have shares of 0."""
    every = list(texts.values())
    together = quality.measure(pa.array(every))
    alone = np.concatenate([quality.measure(pa.array([t], pa.string())) for t in every])
    assert np.allclose(together, alone) and np.isfinite(together).all()
    row = dict(zip(quality.MEASURES, quality.measure(pa.array(["One two two.\nOne two two.\n\nx|"]))[0], strict=True))
    assert (row["words"], row["lines"], row["bar"] * 29) == (7, 3, 1)
    assert np.isclose([row["distinct_words"], row["distinct_lines"], row["ended_lines"], row["commonest_word"]], [4 / 7, 2 / 3, 2 / 3, 2 / 7]).all()
    assert not quality.measure(pa.array([None, ""], pa.string())).any()


def test_labels_of_one_class_or_none(spark, docs, texts, none):
    for label, high in ((1, True), (0, False)):
        labels = spark.createDataFrame([(1, label), (1, 0), (2, label)], "doc_id long, quality int")
        scores = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
        assert len(scores) == len(texts) and all((r.score > 0.5) == high for r in scores)
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(r.score < 0.5 for r in quality.score_quality(docs, model).collect())
    assert quality.score_quality(none, model).count() == 0
