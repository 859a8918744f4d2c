"""Iterative graph algorithms on words: centrality over adjacent words and sentiment propagation through shared works."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertone.operators.lookups import SkewedRows
from papertone.operators.tokens import (
    mask_words,
    content_words,
    explode_words,
    tokenize,
)
from papertone.session import get_shuffle_parallelism
from papertone.storage.scratch import cached, staged
from papertone.storage.sizes import fits_broadcast

POLARITIES = ("positive", "negative")

# Query planning slows down as lineage grows, so materialize the values after this many iterations.
ITERATIONS_PER_PLAN = 2


def _iterate(
    edges: DataFrame,
    values: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
    iterations: int,
) -> DataFrame:
    """Join edges to node values on `word` and compute new values with `update_fn`, repeating `iterations` times.

    If the vocabulary is small enough to broadcast, the edges are never shuffled. Otherwise, only the values of the
    most frequent words are broadcast, and each iteration is materialized before the next.
    """
    can_broadcast = fits_broadcast(values)
    skewed_edges = SkewedRows(edges, "word")
    for iteration in range(1, iterations + 1):
        values = update_fn(skewed_edges.join(values, small=can_broadcast))
        if (
            not can_broadcast
            or iteration % ITERATIONS_PER_PLAN == 0
            or iteration == iterations
        ):
            values = staged(values)
    return values


def neighbour_links(works: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build bidirectional `(word, neighbour, weight)` edges between adjacent words in abstracts, without self-loops."""
    n_bigrams = F.size("words") - 1
    bigrams = F.arrays_zip(
        F.slice("words", 1, n_bigrams).alias("a"),
        F.slice("words", 2, n_bigrams).alias("b"),
    )
    masked = mask_words(tokenize(works), stop_words)
    directed_edges = (
        masked.where(n_bigrams > 0)
        .select(F.inline(bigrams))
        .where(F.col("a") != F.col("b"))
    )
    undirected_edges = directed_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    weighted_edges = undirected_edges.groupBy("a", "b").agg(
        F.count("*").alias("weight")
    )
    return weighted_edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("word", "neighbour"), "weight"
    )


def word_centrality(
    works: DataFrame, stop_words: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank for each word that has a neighbour, as in TextRank. The values sum to 1."""
    edges = staged(neighbour_links(works, stop_words))
    nodes = staged(
        edges.groupBy("word").agg(
            F.count("*").alias("n_neighbours"), F.sum("weight").alias("strength")
        )
    )
    uniform_rank = 1 / max(nodes.count(), 1)

    def update_ranks(joined: DataFrame) -> DataFrame:
        # Edges are symmetric, so degree and strength can be recomputed from incoming edges without a join.
        incoming_rank = F.sum(F.col("centrality") * F.col("weight") / F.col("strength"))
        return joined.groupBy(F.col("neighbour").alias("word")).agg(
            F.count("*").alias("n_neighbours"),
            F.sum("weight").alias("strength"),
            ((1 - damping) * uniform_rank + damping * incoming_rank).alias(
                "centrality"
            ),
        )

    with cached(edges):
        return _iterate(
            edges,
            nodes.withColumn("centrality", F.lit(uniform_rank)),
            update_ranks,
            iterations,
        )


def expand_lexicon(
    works: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    iterations: int = 5,
    min_works: int = 5,
) -> DataFrame:
    """Estimate `positive` and `negative` scores for words missing from the lexicon using label propagation.

    Lexicon words are seeds, fixed at their absolute weight for the matching polarity; other words start at 0. Each
    iteration averages word scores per work, then averages work scores per non-seed word.
    """
    # Materialize the nondeterministic IDs immediately so a task retry cannot reassign them.
    with_ids = content_words(works, stop_words).select(
        F.monotonically_increasing_id(), F.array_distinct("words")
    )
    staged_texts = staged(with_ids.toDF("work", "words"))
    texts = staged_texts.repartition(
        max(
            staged_texts.rdd.getNumPartitions(),
            get_shuffle_parallelism(works.sparkSession),
        ),
        "work",
    )
    weight = F.col("weight")
    n_works = F.count("*").alias("n_works")
    means = [F.avg(polarity).alias(polarity) for polarity in POLARITIES]

    def apply_seed_scores(word_scores: DataFrame) -> DataFrame:
        seed_scores = {
            "positive": F.greatest(weight, F.lit(0)),
            "negative": F.greatest(-weight, F.lit(0)),
        }
        scores = {
            polarity: F.when(weight.isNull(), F.col(polarity)).otherwise(
                seed_scores[polarity]
            )
            for polarity in POLARITIES
        }
        return word_scores.join(lexicon, "word", "left").withColumns(scores)

    def propagate_scores(joined: DataFrame) -> DataFrame:
        # The texts are partitioned by work, so neither this aggregation nor the join needs a shuffle.
        work_scores = texts.join(
            joined.groupBy("work").agg(*means).hint("shuffle_hash"), "work"
        )
        return apply_seed_scores(
            explode_words(work_scores, *POLARITIES).groupBy("word").agg(n_works, *means)
        )

    with cached(texts):
        vocabulary = (
            explode_words(texts)
            .groupBy("word")
            .agg(n_works)
            .withColumns(dict.fromkeys(POLARITIES, F.lit(0.0)))
        )
        propagated = _iterate(
            explode_words(texts, "work"),
            staged(apply_seed_scores(vocabulary)),
            propagate_scores,
            iterations,
        )
    return propagated.where(weight.isNull() & (F.col("n_works") >= min_works)).select(
        "word", "n_works", *POLARITIES
    )
