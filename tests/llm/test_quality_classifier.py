"""Tests for the FTRL classifier: weight updates, held-out accuracy and edge cases."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from papertone.llm import quality_classifier
from papertone.llm.quality_classifier import (
    FtrlParams,
    QualityModel,
    classify_quality,
    filter_by_quality_score,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_prose,
)

PHRASES = [
    (1, "now we click"),
    (1, "now we click"),
    (0, "casino bonus spins"),
    (0, "click we now"),
]


def make_labeled_examples(spark, seeds):
    """Build labeled prose and synthetic spam that differ only in vocabulary or only in word order."""
    rows = []
    for seed in seeds:
        words = generate_prose(seed, 80).split()
        label, phrase = PHRASES[seed % 4]
        rows.append(
            (
                " ".join(
                    f"{word} {phrase}" if i % 8 == 0 else word
                    for i, word in enumerate(words)
                ),
                label,
            )
        )
    return spark.createDataFrame(rows, "text string, label int")


def test_updates_match_published_ftrl_algorithm():
    ftrl = FtrlParams(alpha=0.5, beta=1.0, l1=0.2, l2=0.1)
    rng = random.Random(0)
    state = np.zeros((12, 2))
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i):
        thresholded_z = (
            0 if abs(z[i]) <= ftrl.l1 else z[i] - math.copysign(ftrl.l1, z[i])
        )
        return -thresholded_z / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)

    for _ in range(200):
        x, label = {i: rng.random() for i in rng.sample(range(12), 4)}, rng.randint(
            0, 1
        )
        ftrl.update(state, np.array(list(x)), np.array(list(x.values())), label)
        error = (
            1
            / (1 + math.exp(-sum(compute_weight(i) * value for i, value in x.items())))
            - label
        )
        for i, value in x.items():
            gradient = error * value
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += gradient**2
    assert ftrl.weights(*state.T) == pytest.approx(
        [compute_weight(i) for i in range(12)]
    )


def test_sharded_model_learns_vocabulary_and_word_order_and_can_be_reloaded(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_SHARD", 100)
    invalid_df = spark.createDataFrame(
        [("casino", None), ("casino", 7), (None, 0)], "text string, label int"
    )
    QualityModel.train(make_labeled_examples(spark, range(400)).union(invalid_df)).save(
        spark, folder("model")
    )
    model = QualityModel.load(spark, folder("model"))
    held_out_df = make_labeled_examples(spark, range(1000, 1200))
    assert (
        classify_quality(held_out_df, model)
        .where(F.col("predicted") != F.col("label"))
        .count()
        == 0
    )
    assert to_multiset(filter_by_quality_score(held_out_df, model)) == to_multiset(
        held_out_df.where("label = 1")
    )

    docs = documents(spark, make_edge_case_documents())
    scored_df = classify_quality(docs, model)
    assert scored_df.columns == docs.columns
    assert to_multiset(
        scored_df.where(F.col("score").between(0, 1)).select(docs.columns[:4])
    ) == to_multiset(make_edge_case_documents())
    assert (
        scored_df.select("text", "score").distinct().count()
        == docs.select("text").distinct().count()
    )


def test_empty_training_set_scores_at_threshold_and_predicts_positive(spark):
    model = QualityModel.train(make_labeled_examples(spark, []))
    assert to_multiset(
        classify_quality(make_labeled_examples(spark, range(3)), model).select(
            "score", "predicted"
        )
    ) == {(0.5, 1): 3}
    assert filter_by_quality_score(documents(spark, []), model).count() == 0
