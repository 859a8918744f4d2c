"""Derive labels from reader annotations, and use them to learn and evaluate sentiment lexicons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertone.operators.filters import parse_creation_date
from papertone.operators.scoring import mean_score, score_sentiment
from papertone.operators.tokens import (
    WORK_COUNT_TOKEN,
    explode_distinct_words,
    tokenize,
    with_work_count_token,
    exclude_words,
)
from papertone.operators.versions import latest_versions
from papertone.storage.scratch import staged


def label_works(works: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return each DOI's latest abstract and date, with its majority-vote `label`: 1, -1 or null."""
    labels = annotations.groupBy("doi").agg(
        F.nullifzero(F.signum(F.sum("label")).cast("int")).alias("label")
    )
    latest = parse_creation_date(latest_versions(works)).select(
        "doi", "abstract", "creation_date"
    )
    return latest.join(labels, "doi", "left")


def learn_lexicon(
    labelled: DataFrame, stop_words: DataFrame, min_works: int = 5
) -> DataFrame:
    """Weight each word by the log-likelihood ratio of its occurrence in positive versus negative works.

    Both probabilities use Laplace (add-one) smoothing. Words in fewer than `min_works` works are dropped.
    """
    label = F.col("label")
    counts = staged(
        explode_distinct_words(
            with_work_count_token(tokenize(labelled.where(label.isNotNull()))), "label"
        )
        .groupBy("word")
        .agg(
            F.count_if(label > 0).alias("n_positive"),
            F.count_if(label < 0).alias("n_negative"),
        )
    )
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    totals = (
        counts.where(F.col("word") == WORK_COUNT_TOKEN)
        .select(F.struct(n_positive, n_negative))
        .scalar()
    )
    frequent = counts.where(
        (F.col("word") != WORK_COUNT_TOKEN) & (n_positive + n_negative >= min_works)
    ).withColumn("all", totals)
    positive_likelihood = (n_positive + 1) / (F.col("all.n_positive") + 2)
    negative_likelihood = (n_negative + 1) / (F.col("all.n_negative") + 2)
    weight = F.log(positive_likelihood / negative_likelihood)
    return exclude_words(frequent, stop_words).select(
        "word", n_positive, n_negative, weight.alias("weight")
    )


def evaluate_lexicon(labelled: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For each label, count the works whose lexicon score has the same sign, is 0, or has the opposite sign."""
    scored = score_sentiment(
        tokenize(labelled.where(F.col("label").isNotNull())), lexicon
    )
    margin = F.col("score") * F.col("label")
    return scored.groupBy("label").agg(
        F.count("*").alias("n_works"),
        F.count_if(margin > 0).alias("n_agreeing"),
        F.count_if(margin == 0).alias("n_undecided"),
        F.count_if(margin < 0).alias("n_opposed"),
        mean_score(F.sum("score"), F.count("*")).alias("sentiment"),
    )
