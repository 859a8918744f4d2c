"""Lexicon-based sentiment scoring: a work's score is the sum of the weights of its word occurrences.

A lexicon is a table of distinct `word`s with an integer `weight`. Scores remain integers until the final division,
so results do not depend on partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertone.functions.columns import evaluate_once, is_first_exploded_row, total
from papertone.operators.lookups import SkewedRows, inline_lookup
from papertone.operators.tokens import explode_words
from papertone.storage.scratch import staged


def mean_score(
    score_sum: Column | str = "score_sum", n_works: Column | str = "n_works"
) -> Column:
    """Compute a group's mean score from its totals, or null if the group has no works."""
    return F.try_divide(score_sum, n_works)


def sentiment_totals(
    tokenized: DataFrame, lexicon: DataFrame, *keys: Column | str
) -> DataFrame:
    """Aggregate `n_works` and `score_sum` by `keys`, for a batch or streaming DataFrame of tokenized works.

    Weights are summed directly per group, so if the lexicon is small enough to broadcast, only partial
    aggregates are shuffled.
    """
    keyed = tokenized.select(*keys, "words")
    occurrences = keyed.select(
        *keyed.columns[:-1], F.posexplode_outer("words").alias("index", "word")
    )
    return (
        SkewedRows(occurrences, "word")
        .join(lexicon.select("word", "weight"), "left")
        .where(F.col("weight").isNotNull() | is_first_exploded_row("index"))
        .groupBy(*occurrences.columns[:-2])
        .agg(
            F.count_if(is_first_exploded_row("index")).alias("n_works"),
            total("weight").alias("score_sum"),
        )
    )


def score_sentiment(
    tokenized: DataFrame, lexicon: DataFrame, only: Column | None = None
) -> DataFrame:
    """Add `hits`, the non-zero weights of each tokenized work's words, and `score`, their sum.

    If `only` is given, works that do not satisfy that condition skip the lookup and score 0.
    """
    nonzero_lexicon = lexicon.where(F.col("weight") != 0)
    words_to_score = (
        F.col("words")
        if only is None
        else F.when(only, F.col("words")).otherwise(F.array())
    )
    if weight_lookup := inline_lookup(nonzero_lexicon, "word", "weight"):
        with_hits = tokenized.withColumn(
            "hits", evaluate_once(weight_lookup.get_all(words_to_score))
        )
    else:
        with_hits = _hits_by_join(tokenized, words_to_score, nonzero_lexicon)
    score = F.aggregate(
        "hits", F.lit(0).cast("bigint"), lambda acc, weight: acc + weight
    )
    return with_hits.withColumn("score", score)


def _hits_by_join(
    tokenized: DataFrame, words_to_score: Column, lexicon: DataFrame
) -> DataFrame:
    """Add `hits` by joining a lexicon of any size. Texts are keyed by hash, which is stable across task retries."""
    keyed = tokenized.withColumn(
        "text_key", F.sha2(F.array_join(words_to_score, " "), 256)
    )
    distinct_texts = keyed.select(
        "text_key", words_to_score.alias("words")
    ).dropDuplicates(["text_key"])
    occurrences = staged(explode_words(distinct_texts, "text_key"))
    weights = SkewedRows(occurrences, "word").join(lexicon)
    hits = staged(
        weights.groupBy("text_key").agg(
            F.to_json(F.collect_list("weight")).alias("hits")
        )
    )
    with_hits = SkewedRows(keyed, "text_key").join(hits, "left")
    parsed_hits = F.from_json(F.coalesce("hits", F.lit("[]")), "array<int>")
    return with_hits.select(*tokenized.columns, parsed_hits.alias("hits"))
