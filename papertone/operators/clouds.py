"""Word clouds. With map-side aggregation, even the most frequent word shuffles only one row per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertone.functions.columns import evaluate_once
from papertone.functions.dates import DateLike
from papertone.functions.text import build_bigrams, contains_phrase, tokenize_keyword
from papertone.operators.filters import filter_valid_dates, is_created_between
from papertone.operators.ranking import top, top_per_group
from papertone.operators.tokens import (
    ABSTRACT,
    mask_words,
    count_words,
    explode_words,
    tokenize,
    exclude_words,
)
from papertone.storage.scratch import staged

CLOUD_SIZE = 100

# A word's display weight is this factor times the square root of its frequency.
WEIGHT_SCALE = 0.02


def word_frequencies(
    works_df: DataFrame, stop_words: DataFrame, text_cols: Sequence[str] = ABSTRACT
) -> DataFrame:
    """Compute each word's `frequency`, excluding stop words. Supports batch and streaming DataFrames."""
    counts_df = (
        explode_words(tokenize(works_df, text_cols))
        .groupBy("word")
        .agg(F.count("*").alias("frequency"))
    )
    return exclude_words(counts_df, stop_words)


def frequencies_with_subset(
    tokenized_df: DataFrame, stop_words: DataFrame, in_subset: Column
) -> DataFrame:
    """Compute each word's overall `frequency` and its `part_frequency` in works matching `in_subset`, in one pass."""
    flagged_df = tokenized_df.withColumn("in_part", evaluate_once(in_subset))
    agg_exprs = (
        F.count("*").alias("frequency"),
        F.count_if("in_part").alias("part_frequency"),
    )
    return exclude_words(
        explode_words(flagged_df, "in_part").groupBy("word").agg(*agg_exprs), stop_words
    )


def top_words(frequencies_df: DataFrame, k: int = CLOUD_SIZE) -> DataFrame:
    """Return the `k` most frequent words in order, with their `position`. Ties are broken by word, ascending."""
    return top(frequencies_df, [F.desc("frequency"), "word"], k)


def word_weights(frequencies_df: DataFrame) -> DataFrame:
    """Add each word's display `weight`."""
    return frequencies_df.withColumn("weight", F.sqrt("frequency") * WEIGHT_SCALE)


def build_cloud(frequencies_df: DataFrame, k: int = CLOUD_SIZE) -> DataFrame:
    """Return the `k` most frequent words with their weights, in display order."""
    return top_words(word_weights(frequencies_df), k)


def word_cloud(
    works_df: DataFrame, stop_words: DataFrame, k: int = CLOUD_SIZE
) -> DataFrame:
    """Build a word cloud from all abstracts."""
    return build_cloud(word_frequencies(works_df, stop_words), k)


def keyword_cloud(
    works_df: DataFrame,
    keyword: str,
    start: DateLike,
    end: DateLike,
    stop_words: DataFrame,
    k: int = CLOUD_SIZE,
) -> DataFrame:
    """Build a word cloud for keyword matches in a date range, excluding the keyword and adding `corpus_frequency`."""
    phrase = tokenize_keyword(keyword)
    in_range = is_created_between(start, end)
    counts_df = frequencies_with_subset(
        tokenize(works_df), stop_words, in_range & contains_phrase("words", phrase)
    )
    match_counts_df = counts_df.where(
        (F.col("part_frequency") > 0) & ~F.col("word").isin(phrase)
    ).select(
        "word",
        F.col("part_frequency").alias("frequency"),
        F.col("frequency").alias("corpus_frequency"),
    )
    return build_cloud(match_counts_df, k)


def clouds_by_year(
    works_df: DataFrame, stop_words: DataFrame, k: int = CLOUD_SIZE
) -> DataFrame:
    """Build a word cloud per creation year, with each word's `share` of the yearly total, excluding stop words."""
    occurrences_df = explode_words(
        tokenize(filter_valid_dates(works_df)),
        F.year("creation_date").alias("creation_year"),
    )
    counts_df = occurrences_df.groupBy("creation_year", "word").agg(
        F.count("*").alias("frequency")
    )
    counts_df = staged(exclude_words(counts_df, stop_words))
    yearly_totals_df = counts_df.groupBy("creation_year").agg(
        F.sum("frequency").alias("n_in_year")
    )
    top_words_df = word_weights(
        top_per_group(counts_df, ["creation_year"], [F.desc("frequency"), "word"], k)
    )
    share = (F.col("frequency") / F.col("n_in_year")).alias("share")
    joined_df = top_words_df.join(yearly_totals_df, "creation_year")
    return joined_df.select(
        "creation_year", "word", "frequency", share, "weight", "position"
    )


def phrase_cloud(
    works_df: DataFrame, stop_words: DataFrame, k: int = CLOUD_SIZE
) -> DataFrame:
    """Build a word cloud of bigrams that contain no stop words."""
    # Most bigrams contain a stop word, so mask stop words first to avoid generating those bigrams.
    masked_df = mask_words(tokenize(works_df), stop_words)
    bigram_counts_df = count_words(
        masked_df.select(evaluate_once(build_bigrams("words")).alias("words"))
    )
    return build_cloud(bigram_counts_df, k).withColumnRenamed("word", "phrase")
