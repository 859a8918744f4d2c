"""Machine learning queries: sentiment models, topic models and word vectors trained on the corpus."""

from pyspark.sql import DataFrame, SparkSession

from papertone.functions.dates import DateLike
from papertone.learning.classifier import (
    SentimentModel,
    compute_monthly_ratings,
    train_and_classify,
)
from papertone.learning.labels import label_works, learn_lexicon, evaluate_lexicon
from papertone.learning.topics import learn_topics
from papertone.learning.word_vectors import learn_word_vectors, suggest_keywords
from papertone.operators.filters import matching_works
from papertone.operators.requests import requested_keywords
from papertone.operators.versions import latest_versions
from papertone.plans.defaults import KEYWORD, START, STORE_END
from papertone.sources.data_folder import read_spread, read_table
from papertone.storage.scratch import new_scratch_path, staged
from papertone.storage.tables import publish_table


def _read_labelled_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_works(
        read_table(spark, data_dir, "stored_works"),
        read_table(spark, data_dir, "sentiment_labels"),
    )


def sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: DateLike = "2023-07-01",
    output: str | None = None,
) -> DataFrame:
    """Train a sentiment classifier on labelled abstracts, evaluate it on newer works and classify the whole corpus."""
    return train_and_classify(
        _read_labelled_works(spark, data_dir),
        test_from,
        output or new_scratch_path(spark, "classifier"),
    )


def learned_sentiment_series(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = STORE_END,
    output: str | None = None,
) -> DataFrame:
    """Train a model on human labels, save it and use it to compute a keyword's monthly sentiment."""
    works = staged(_read_labelled_works(spark, data_dir))
    matches = matching_works(works, keyword, start, end)
    return compute_monthly_ratings(
        matches,
        SentimentModel.train(works, output or new_scratch_path(spark, "classifier")),
    )


def learned_lexicon(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Learn a weighted sentiment lexicon for this corpus from the labelled abstracts and publish it."""
    lexicon = learn_lexicon(
        _read_labelled_works(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )
    return publish_table(lexicon, output or new_scratch_path(spark, "lexicon"))


def lexicon_against_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lexicon's reliability by counting how often the sign of its score matches the human label."""
    return evaluate_lexicon(
        _read_labelled_works(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def abstract_topics(
    spark: SparkSession, data_dir: str, *, n_topics: int = 12, output: str | None = None
) -> DataFrame:
    """Fit a topic model, assign a topic to the latest version of each work and write a word cloud per topic."""
    latest_works = latest_versions(read_table(spark, data_dir, "stored_works"))
    stop_words = read_table(spark, data_dir, "stop_words")
    return learn_topics(
        latest_works, stop_words, output or new_scratch_path(spark, "topics"), n_topics
    )


def related_keywords(
    spark: SparkSession, data_dir: str, *, k: int = 10, output: str | None = None
) -> DataFrame:
    """Train word vectors on all abstracts, publish them and return each requested keyword's `k` nearest neighbours."""
    works = read_spread(spark, data_dir, "stored_works")
    stop_words = read_table(spark, data_dir, "stop_words")
    vectors = publish_table(
        learn_word_vectors(works, stop_words),
        output or new_scratch_path(spark, "word-vectors"),
    )
    return suggest_keywords(
        requested_keywords(read_table(spark, data_dir, "chart_requests")), vectors, k
    )
