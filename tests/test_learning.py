"""Tests for ML model quality on held-out or synthetic data, and for robustness to edge-case and empty tables."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from papertone.learning import word_vectors
from papertone.learning.classifier import SentimentModel, train_and_classify
from papertone.learning.labels import label_works
from papertone.learning.topics import learn_topics
from papertone.operators import lookups
from papertone.operators.tokens import content_words
from papertone.plans import learned, learned_sql
from tests.helpers import (
    assert_same_table,
    make_df,
    rows,
    run_sql,
    sql_rows,
    stop_words,
    store,
    values,
    work,
)
from tests.odd_tables import EdgeCaseTableGenerator, write_data_folder


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, samples, tmp_path_factory):
    if request.param == "sample":
        return f"{samples}/sf0.1"
    tables = EdgeCaseTableGenerator(seed=5).tables() if request.param == "odd" else {}
    return write_data_folder(tmp_path_factory.mktemp(request.param), tables)


def test_classifier_scores_every_work_and_meets_holdout_accuracy_threshold(
    spark, data_dir, folder
):
    result_df = learned.sentiment_classifier(spark, data_dir, output=folder("out"))
    assert_same_table(
        result_df.select("doi", "split", "label"),
        run_sql(data_dir, learned_sql.SPLITS_AND_LABELS),
    )

    predictions = result_df.collect()
    assert all(
        0 <= row.p_positive <= 1
        and row.predicted == (1 if row.p_positive >= 0.5 else -1)
        for row in predictions
    )
    if sum(row.split == "train" for row in predictions) >= 2000:
        is_correct = [
            row.predicted == row.label for row in predictions if row.split == "test"
        ]
        assert statistics.mean(is_correct) >= 0.72
        assert rows(spark.read.parquet(folder("out/accuracy"))) == [
            (len(is_correct), pytest.approx(statistics.mean(is_correct)))
        ]


def classify_small_dataset(spark, path, labels_by_prefix):
    works = [
        work(f"{text} {n}", text, "2022-01-01")
        for text in ("sunny", "gloomy")
        for n in range(8)
    ]
    works += [work(f"new {n}", "sunny", "2024-01-01") for n in range(30)]
    labels_df = make_df(
        spark,
        "doi string, label int",
        [(doi, labels_by_prefix[doi.split()[0]]) for doi, *_ in works],
    )
    result_df = train_and_classify(
        label_works(store(spark, *works), labels_df), "2023-07-01", path
    )
    return {
        (doi.split()[0], round(probability, 9))
        for doi, probability in rows(result_df, "doi", "p_positive")
    }


def test_holdout_labels_do_not_leak_into_training(spark, folder):
    probabilities = dict(
        classify_small_dataset(
            spark, folder("out"), {"sunny": 1, "gloomy": -1, "new": -1}
        )
    )
    assert (
        probabilities["gloomy"] < 0.5 < probabilities["sunny"] == probabilities["new"]
    )


def test_single_class_training_set_yields_uniform_probabilities(spark, folder):
    probabilities = classify_small_dataset(
        spark, folder("out"), {"sunny": 1, "gloomy": None, "new": -1}
    )
    assert {probability for _, probability in probabilities} == {0.5}


def test_learned_sentiment_series_correlates_with_labels(spark, data_dir):
    result_df = learned.learned_sentiment_series(spark, data_dir)
    assert_same_table(
        result_df.drop("sentiment"), run_sql(data_dir, learned_sql.MONTHLY_LABEL_MEANS)
    )
    pairs = rows(result_df, "sentiment", "label_mean")
    assert all(-1 <= sentiment <= 1 for sentiment, _ in pairs)
    if len(pairs) > 30:
        assert statistics.correlation(*zip(*pairs)) >= 0.5


def shared_words_per_pair(groups):
    shared_count = sum(
        n * (n - 1)
        for group in groups
        for n in Counter(word for words in group for word in words).values()
    )
    return shared_count / sum(len(group) * (len(group) - 1) for group in groups)


def test_word_overlap_within_topics_exceeds_corpus_baseline(spark, data_dir, folder):
    words_by_doi = dict(sql_rows(data_dir, learned_sql.CONTENT_WORDS))
    assignments = rows(learned.abstract_topics(spark, data_dir, output=folder("out")))
    assert sorted(row[:2] for row in assignments) == sorted(
        (doi, len(words)) for doi, words in words_by_doi.items()
    )
    assert all(0 <= topic < 12 for *_, topic in assignments)
    if len(assignments) >= 1000:
        clusters = [
            [
                set(words_by_doi[doi])
                for doi, _, topic in assignments
                if topic == topic_id
            ]
            for topic_id in range(12)
        ]
        assert (
            sum(map(bool, clusters)) >= 10
            and max(map(len, clusters)) < len(assignments) / 3
        )
        assert shared_words_per_pair(clusters) >= 1.7 * shared_words_per_pair(
            [sum(clusters, [])]
        )
        assert (
            len(PipelineModel.load(folder("out/model")).stages[-1].clusterCenters())
            == 12
        )
        assert set(values(spark.read.parquet(folder("out/clouds")), "topic")) == {
            topic for *_, topic in assignments
        }


def test_single_work_is_assigned_a_topic(spark, folder):
    assert rows(
        learn_topics(store(spark, work("a", "word")), stop_words(spark), folder("out"))
    ) == [("a", 1, 0)]


def test_stop_words_are_removed_when_list_exceeds_inline_limit(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_INLINE_ROWS", 0)
    works_df = store(spark, work("a", "the sea the sea"), work("b", "the"))
    assert rows(content_words(works_df, stop_words(spark, "the", "the"), "doi")) == [
        ("a", ["sea", "sea"])
    ]


def test_related_keywords_are_ranked_and_exclude_stop_words_and_query_terms(
    spark, data_dir
):
    suggestions = sorted(rows(learned.related_keywords(spark, data_dir)))
    stop_word_set = set(run_sql(data_dir, "FROM stop_words")["word"].to_pylist())
    assert suggestions == sorted(suggestions, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        word not in stop_word_set | {*keyword.split()}
        for keyword, _, word, *_ in suggestions
    )
    assert [
        rank for keyword, rank, *_ in suggestions if keyword == "climate change"
    ] == (suggestions and list(range(1, 11)))


@pytest.mark.parametrize("block_sizes", [(1, 1), (2, 40)])
def test_related_keywords_recover_synthetic_topics_and_match_brute_force_search(
    spark, monkeypatch, block_sizes
):
    monkeypatch.setattr(word_vectors, "KEYWORDS_PER_BLOCK", block_sizes[0])
    monkeypatch.setattr(word_vectors, "WORDS_PER_BLOCK", block_sizes[1])
    rng = random.Random(6)
    words_by_topic = {
        name: [f"{name}{n}" for n in range(12)]
        for name in ("sea", "cell", "law", "star")
    }
    common_words = [f"common{n}" for n in range(60)]
    abstracts = [
        " ".join(rng.sample(words, 5) + rng.sample(common_words, 8))
        for words in [*words_by_topic.values()] * 100
    ]
    vectors_df = word_vectors.learn_word_vectors(
        store(spark, *(work(abstract=a) for a in abstracts)), stop_words(spark)
    )
    keywords_df = make_df(
        spark,
        "keyword string",
        [("sea0",), ("cell3",), ("law1 unheard",), ("unheard",)],
    )
    suggestions = sorted(
        rows(word_vectors.suggest_keywords(keywords_df, vectors_df.repartition(3), k=5))
    )

    unit_vectors = {
        word: np.array(vector) / np.linalg.norm(vector)
        for word, vector in rows(vectors_df, "word", "vector")
    }
    shrinkage = {
        word: n / (n + word_vectors.SMOOTHING_WORKS)
        for word, n in rows(vectors_df, "word", "n_works")
    }
    assert {keyword for keyword, *_ in suggestions} == {"sea0", "cell3", "law1 unheard"}
    for keyword, rank, word, similarity, _ in suggestions:
        query_term = keyword.split()[0]
        assert word in words_by_topic[query_term[:-1]]
        assert (
            word
            == sorted(
                unit_vectors.keys() - {query_term},
                key=lambda candidate: -unit_vectors[query_term]
                @ unit_vectors[candidate]
                * shrinkage[candidate],
            )[rank - 1]
        )
        assert similarity == pytest.approx(
            unit_vectors[query_term] @ unit_vectors[word] * shrinkage[word], abs=1e-6
        )


def test_related_keywords_are_unchanged_when_stop_words_exceed_inline_limit(
    spark, samples, monkeypatch
):
    inlined_result = learned.related_keywords(spark, f"{samples}/sf0.001").toArrow()
    monkeypatch.setattr(lookups, "MAX_INLINE_ROWS", 0)
    assert_same_table(
        learned.related_keywords(spark, f"{samples}/sf0.001"), inlined_result
    )


def test_word_in_single_abstract_has_vector_and_weight_in_both_models(spark, folder):
    works_df = store(
        spark, work("a", "rare sea"), work("b", "sea sky"), work("c", "sky sun")
    )
    vectors_df = word_vectors.learn_word_vectors(works_df, stop_words(spark))
    assert (
        word_vectors.suggest_keywords(
            make_df(spark, "keyword string", [("rare",)]), vectors_df
        ).count()
        == 3
    )

    learn_topics(works_df, stop_words(spark), folder("topics"))
    hashing_tf, scaler, *_ = PipelineModel.load(folder("topics/model")).stages
    assert scaler.getScalingVec()[hashing_tf.indexOf("rare")] > 0
    labelled_df = label_works(
        works_df,
        make_df(spark, "doi string, label int", [("a", 1), ("b", -1), ("c", -1)]),
    )
    hashing_tf, regression = SentimentModel.train(
        labelled_df, folder("classifier")
    ).stages.stages
    assert regression.coefficients[hashing_tf.indexOf("rare")] > 0
