"""Vocabulary statistics: word frequencies, positions, trends and co-occurrence."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertone.functions.columns import evaluate_once
from papertone.functions.text import words
from papertone.operators.clouds import CLOUD_SIZE, word_cloud
from papertone.operators.filters import filter_created
from papertone.operators.ranking import top
from papertone.operators.tokens import (
    WORK_COUNT_TOKEN,
    count_words,
    explode_distinct_words,
    explode_words,
    tokenize,
    with_work_count_token,
    exclude_words,
)
from papertone.storage.scratch import staged

# Each task's co-occurrence matrix grows quadratically with the number of words.
MAX_PAIRED_WORDS = 2_000

_PAIR_COUNTS = ("n_a", "n_b", "n_both", "n_all")


def frequencies_by_field(works: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count each word's occurrences in titles and in abstracts, and the works that contain it in either field."""
    tokenized = tokenize(works).withColumn("title_words", evaluate_once(words("title")))
    word_lists = F.array("title_words", "words", F.array_union("title_words", "words"))
    occurrences = explode_words(
        tokenized.select(F.posexplode(word_lists).alias("list_no", "words")), "list_no"
    )
    count_cols = ("title_frequency", "abstract_frequency", "n_works")
    counts = (
        F.count_if(F.col("list_no") == list_no).alias(name)
        for list_no, name in enumerate(count_cols)
    )
    return exclude_words(occurrences.groupBy("word").agg(*counts), stop_words)


def rising_words(
    works: DataFrame, stop_words: DataFrame, year: int, k: int = 100, min_works: int = 5
) -> DataFrame:
    """Return the top `k` words by year-over-year growth in document frequency for `year`.

    Add-one smoothing keeps the ratio defined for new words. `growth` normalizes it by each year's work count.
    """
    tokenized = with_work_count_token(
        tokenize(filter_created(works, f"{year - 1:04d}-01-01", f"{year:04d}-12-31"))
    )
    counts = staged(
        explode_distinct_words(
            tokenized, (F.col("creation_date") >= f"{year:04d}-01-01").alias("after")
        )
        .groupBy("word")
        .agg(
            F.count_if(~F.col("after")).alias("n_before"),
            F.count_if("after").alias("n_after"),
        )
    )
    ratio = (F.col("n_after") + 1) / (F.col("n_before") + 1)
    baseline_ratio = (
        counts.where(F.col("word") == WORK_COUNT_TOKEN).select(ratio).scalar()
    )
    candidates = exclude_words(
        counts.where(
            (F.col("word") != WORK_COUNT_TOKEN) & (F.col("n_after") >= min_works)
        ),
        stop_words,
    )
    return top(candidates, [ratio.desc(), "word"], k).select(
        "word",
        "n_before",
        "n_after",
        (ratio / baseline_ratio).alias("growth"),
        "position",
    )


def find_stop_word_candidates(
    works: DataFrame, stop_words: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Find words not in `stop_words` that occur in at least `min_percent` percent of the works that have words."""
    counts = staged(
        count_words(with_work_count_token(tokenize(works).where(F.size("words") > 0)))
    )
    total_works = (
        counts.where(F.col("word") == WORK_COUNT_TOKEN).select("n_works").scalar()
    )
    with_total = counts.where(F.col("word") != WORK_COUNT_TOKEN).withColumn(
        "n_all", total_works
    )
    candidates = exclude_words(
        with_total.where(F.col("n_works") * 100 >= F.col("n_all") * min_percent),
        stop_words,
    )
    return candidates.select(
        "word",
        "n_works",
        "frequency",
        (F.col("n_works") / F.col("n_all")).alias("share"),
    )


def word_positions(works: DataFrame) -> DataFrame:
    """Build a positional index: one row per work and word, with the word's 1-based `positions`.

    Each work's words are sorted within the row and split into runs of the same word, which avoids a shuffle.
    """
    all_positions = F.sequence(F.lit(1), F.size("words"))
    sorted_tokens = F.sort_array(
        F.arrays_zip(F.col("words").alias("word"), all_positions.alias("position"))
    )
    with_sorted = (
        tokenize(works)
        .where(F.size("words") > 0)
        .select("doi", evaluate_once(sorted_tokens).alias("sorted"))
    )

    def get_word(pos: Column) -> Column:
        return F.try_element_at("sorted", pos)["word"]

    def build_posting(run_end: Column, run_index: Column) -> Column:
        offset = F.coalesce(F.get("ends", run_index - 1), F.lit(0))
        positions = F.slice("sorted", offset + 1, run_end - offset)["position"]
        return F.struct(get_word(run_end).alias("word"), positions.alias("positions"))

    run_ends = F.filter(
        F.sequence(F.lit(1), F.size("sorted")),
        lambda pos: ~get_word(pos).eqNullSafe(get_word(pos + 1)),
    )
    return with_sorted.withColumn("ends", evaluate_once(run_ends)).select(
        "doi", F.inline(F.transform("ends", build_posting))
    )


def _count_pairs(
    batches: Iterator[pa.RecordBatch], chosen: list[str]
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences of each pair of `chosen` words in one partition, using each work's `found` array."""
    vocabulary = pa.array(chosen, pa.string())
    cooccurrence = np.zeros((len(chosen), len(chosen)), np.int64)
    n_works = 0
    for batch in batches:
        matches = batch["found"]
        doc_term_matrix = np.zeros((len(matches), len(chosen)))
        doc_term_matrix[
            matches.value_parent_indices().to_numpy(),
            pc.index_in(matches.flatten(), vocabulary).to_numpy(),
        ] = 1
        cooccurrence += (doc_term_matrix.T @ doc_term_matrix).astype(np.int64)
        n_works += len(matches)
    a, b = np.triu_indices(len(chosen), 1)
    counts = [
        cooccurrence[a, a],
        cooccurrence[b, b],
        cooccurrence[a, b],
        np.full(len(a), n_works),
    ]
    yield pa.record_batch(
        [vocabulary.take(a), vocabulary.take(b), *counts],
        ["word_a", "word_b", *_PAIR_COUNTS],
    )


def word_pairs(
    works: DataFrame, stop_words: DataFrame, k: int = CLOUD_SIZE
) -> DataFrame:
    """Compute individual and joint work counts and lift for each co-occurring pair of the word cloud's `k` words.

    Pairs are never exploded per work. Each task multiplies the transpose of its binary document-term matrix by the
    matrix itself, and only those small products are shuffled and summed. The result has up to `k * (k - 1) / 2`
    rows, so a `k` above `MAX_PAIRED_WORDS` raises ValueError before any data is read.
    """
    if k > MAX_PAIRED_WORDS:
        raise ValueError(f"a cloud of at most {MAX_PAIRED_WORDS} words can be paired")
    cloud_words = sorted(
        row.word for row in word_cloud(works, stop_words, k).select("word").collect()
    )
    matched_words = F.array_intersect(
        "words", F.split(F.lit(" ".join(cloud_words)), " ")
    )
    matches = (
        tokenize(works).where(F.size("words") > 0).select(matched_words.alias("found"))
    )
    schema = ", ".join(
        ["word_a string", "word_b string", *(f"{name} bigint" for name in _PAIR_COUNTS)]
    )
    partial_counts = matches.mapInArrow(
        partial(_count_pairs, chosen=cloud_words), schema
    )
    pair_counts = partial_counts.groupBy("word_a", "word_b").agg(
        *(F.sum(name).alias(name) for name in _PAIR_COUNTS)
    )
    lift = (
        F.col("n_both").cast("double")
        * F.col("n_all")
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pair_counts.where(F.col("n_both") > 0).withColumn("lift", lift).drop("n_all")
