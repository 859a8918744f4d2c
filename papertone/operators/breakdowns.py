"""Sentiment breakdowns by work, word, registrant and author."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertone.functions.metadata import split_author_names, registrant_prefix
from papertone.operators.lookups import SkewedRows
from papertone.operators.ranking import top_per_group
from papertone.operators.scoring import mean_score, score_sentiment, sentiment_totals
from papertone.operators.series import period_start, with_sentiment
from papertone.operators.tokens import (
    WORK_COUNT_TOKEN,
    count_words,
    explode_distinct_words,
    tokenize,
    with_work_count_token,
    exclude_words,
)
from papertone.storage.scratch import staged


def _aggregate_scores(scored_df: DataFrame, *keys: str) -> DataFrame:
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("n_works"), F.sum("score").alias("score_sum")
    )


def extremes_per_month(
    matches_df: DataFrame, lexicon: DataFrame, k: int = 3
) -> DataFrame:
    """Return the `k` most positive and `k` most negative works per month, breaking ties by ascending DOI."""
    score = F.col("score")
    labeled_df = (
        score_sentiment(matches_df, lexicon)
        .where(score != 0)
        .select(
            period_start("month").alias("creation_month"),
            F.when(score > 0, "positive").otherwise("negative").alias("side"),
            "doi",
            "title",
            "score",
        )
    )
    ranked_df = top_per_group(
        labeled_df, ["creation_month", "side"], [F.abs(score).desc(), "doi"], k
    )
    return ranked_df.select(
        "creation_month", "side", "position", "doi", "title", "score"
    )


def word_contributions(matches_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each lexicon word's contribution to the yearly mean score. A year's contributions sum to that mean."""
    counts_df = count_words(
        with_work_count_token(matches_df).withColumn(
            "creation_year", F.year("creation_date")
        ),
        "creation_year",
    )
    is_count_token = F.col("word") == WORK_COUNT_TOKEN
    weighted_df = counts_df.join(lexicon, "word", "left").where(
        is_count_token | (F.col("weight") != 0)
    )
    yearly_work_count = F.max(F.when(is_count_token, F.col("n_works"))).over(
        Window.partitionBy("creation_year")
    )
    return weighted_df.select(
        "creation_year",
        "word",
        F.col("frequency").alias("n_occurrences"),
        "n_works",
        (F.col("weight") * F.col("frequency") / yearly_work_count).alias(
            "contribution"
        ),
    ).where(~is_count_token)


def sentiment_by_registrant(matches_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the count, monthly share and mean score of matching works per month and DOI prefix."""
    keys = (
        period_start("month").alias("creation_month"),
        registrant_prefix(F.col("doi")).alias("prefix"),
    )
    totals_df = staged(sentiment_totals(matches_df, lexicon, *keys))
    monthly_totals_df = totals_df.groupBy("creation_month").agg(
        F.sum("n_works").alias("n_in_month")
    )
    return (
        SkewedRows(totals_df, "creation_month")
        .join(monthly_totals_df)
        .select(
            "creation_month",
            "prefix",
            "n_works",
            (F.col("n_works") / F.col("n_in_month")).alias("share"),
            mean_score().alias("sentiment"),
        )
    )


def sentiment_by_author(matches_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the count and mean score of matching works per author name."""
    author = F.explode(split_author_names(F.col("authors"))).alias("author")
    author_scores_df = score_sentiment(matches_df, lexicon).select("score", author)
    return with_sentiment(_aggregate_scores(author_scores_df, "author"))


def sentiment_by_word(works_df: DataFrame, lexicon: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, total score and mean score of the works containing each word, grouped by word and `keys`."""
    word_scores_df = explode_distinct_words(
        score_sentiment(tokenize(works_df), lexicon), *keys, "score"
    )
    return _aggregate_scores(word_scores_df, "word", *keys).withColumn(
        "sentiment", mean_score()
    )


def extreme_words(
    works_df: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    k: int = 50,
    min_works: int = 20,
) -> DataFrame:
    """Return the top `k` and bottom `k` words by the mean sentiment of the works containing them.

    Stop words, lexicon words and words that appear in fewer than `min_works` works are excluded.
    """
    frequent_words_df = sentiment_by_word(works_df, lexicon).where(
        F.col("n_works") >= min_works
    )
    candidates_df = exclude_words(
        frequent_words_df, stop_words.select("word").union(lexicon.select("word"))
    )
    labeled_df = candidates_df.withColumn(
        "side", F.explode(F.lit(["highest", "lowest"]))
    )
    sort_key = F.when(F.col("side") == "highest", -F.col("sentiment")).otherwise(
        F.col("sentiment")
    )
    ranked_df = top_per_group(labeled_df, ["side"], [sort_key, "word"], k)
    return ranked_df.select("side", "position", "word", "n_works", "sentiment")
