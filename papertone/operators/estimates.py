"""Approximate aggregations using fixed-size sketches, for when exact results would shuffle too much data."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertone.functions.columns import has_doi, is_first_exploded_row
from papertone.functions.dates import DateLike, format_month, parse_date_range
from papertone.operators.clouds import CLOUD_SIZE, build_cloud
from papertone.operators.filters import filter_valid_dates, matching_works
from papertone.operators.lookups import SkewedRows
from papertone.operators.scoring import mean_score, score_sentiment, sentiment_totals
from papertone.operators.series import period_start
from papertone.operators.tokens import explode_words, tokenize
from papertone.session import settings
from papertone.storage.scratch import staged

# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
MERGE_GROUPS = 256

# A frequent-items sketch tracking n words has a count error of at most this factor * total occurrences / n.
SKETCH_ERROR_FACTOR = 3.5

# 2^14 registers give distinct counts with a standard error of 0.8%.
HLL_PRECISION = 14

# Spark falls back to sort-based aggregation above this many sketches per task. One per month is well within the limit.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 4096
}


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)


def _smallest_distinct_words(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's first `k` distinct words in byte order."""
    smallest = pa.array([], pa.string())
    for batch in batches:
        smallest = (
            pa.concat_arrays([smallest, batch["word"].cast(pa.string())])
            .unique()
            .sort()[:k]
        )
    yield pa.record_batch([smallest], ["word"])


def estimated_cloud(
    works: DataFrame, stop_words: DataFrame, k: int = CLOUD_SIZE, error: float = 1e-4
) -> DataFrame:
    """Build a word cloud from frequent-items sketches. Counts are off by at most `error` times total occurrences.

    A sketch reports only words whose counts exceed its error bound. If fewer than `k` do, the rest are tied within
    that bound, so the result is padded with the first words in byte order, and only those are counted exactly.
    """
    max_tracked = max(k, int(SKETCH_ERROR_FACTOR / error))
    stop_list = stop_words.select("word", F.lit(True).alias("is_listed")).distinct()
    occurrences = (
        SkewedRows(explode_words(tokenize(works)), "word")
        .join(stop_list, "left")
        .where(F.col("is_listed").isNull())
    )
    accumulated = F.expr(f"approx_top_k_accumulate(word, {max_tracked})").alias(
        "sketch"
    )
    sketches = _with_merge_group(occurrences).groupBy("group").agg(accumulated)
    # Merging zero sketches raises an error. Grouping by a constant returns no rows for empty input instead.
    combined = F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch")
    merged = sketches.groupBy(F.lit("all")).agg(combined)
    top_k = staged(
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias(
                "word", "frequency"
            )
        )
    )
    if not (n_missing := k - top_k.count()):
        return build_cloud(top_k, k)
    candidates = occurrences.select("word").mapInArrow(
        partial(_smallest_distinct_words, k=k), "word string"
    )
    padding = staged(
        candidates.distinct()
        .join(F.broadcast(top_k), "word", "left_anti")
        .orderBy("word")
        .limit(n_missing)
    )
    padding_counts = (
        occurrences.join(F.broadcast(padding), "word")
        .groupBy("word")
        .agg(F.count("*").alias("frequency"))
    )
    return build_cloud(top_k.union(padding_counts), k)


def distinct_counts(works: DataFrame) -> DataFrame:
    """Estimate distinct DOI and word counts per creation month, per year and overall ('all').

    The text is scanned once to build monthly HyperLogLog sketches, which are then unioned for longer periods.
    """
    tokenized = tokenize(filter_valid_dates(works)).select(
        format_month(F.col("creation_date")).alias("month"), "doi", "words"
    )
    occurrences = tokenized.select(
        "month", "doi", F.posexplode_outer("words").alias("index", "word")
    )
    is_first_row = is_first_exploded_row("index")
    months = (
        _with_merge_group(occurrences)
        .groupBy("month", "group")
        .agg(
            F.count_if(is_first_row).alias("n_rows"),
            F.hll_sketch_agg(
                F.when(is_first_row & has_doi(), F.col("doi")), HLL_PRECISION
            ).alias("dois"),
            F.hll_sketch_agg("word", HLL_PRECISION).alias("words"),
        )
    )
    periods = months.withColumn(
        "period", F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all")))
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
        for name in ("dois", "words")
    )
    with settings(works.sparkSession, _SKETCH_AGG_SETTINGS):
        return staged(
            periods.groupBy("period").agg(F.sum("n_rows").alias("n_rows"), *estimates)
        )


def score_quantiles(
    works: DataFrame,
    lexicon: DataFrame,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate monthly score quantiles for works with at least one word, with a rank error of 1 / `accuracy`."""
    scored = score_sentiment(
        tokenize(filter_valid_dates(works)).where(F.size("words") > 0), lexicon
    )
    scores = F.percentile_approx(
        "score", [percent / 100 for percent in percents], accuracy
    )
    months = scored.groupBy(period_start("month").alias("creation_month")).agg(
        F.count("*").alias("n_works"), scores.alias("score")
    )
    quantiles = F.inline(F.arrays_zip(F.lit(list(percents)).alias("percent"), "score"))
    return months.select("creation_month", "n_works", quantiles).select(
        "creation_month", "percent", "n_works", "score"
    )


def yearly_preview(
    sample: DataFrame, keyword: str, start: DateLike, end: DateLike, lexicon: DataFrame
) -> DataFrame:
    """Estimate a keyword's sentiment from a sample of the store, with one row for every year in the range."""
    start_date, end_date = parse_date_range(start, end)
    years = sample.sparkSession.range(
        start_date.year, end_date.year + 1, numPartitions=1
    )
    matches = matching_works(sample, keyword, start, end)
    totals = sentiment_totals(
        matches, lexicon, F.year("creation_date").alias("creation_year")
    )
    return (
        years.select(F.col("id").cast("int").alias("creation_year"))
        .join(totals, "creation_year", "left")
        .select(
            "creation_year",
            F.coalesce("n_works", F.lit(0)).alias("n_sampled"),
            mean_score().alias("sentiment"),
        )
    )
