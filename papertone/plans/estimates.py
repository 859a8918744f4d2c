"""Approximate queries with known error bounds, for stores too large to query exactly in reasonable time."""

from pyspark.sql import DataFrame, SparkSession

from papertone.functions.dates import DateLike
from papertone.jobs.known_dois import save_doi_bloom_filter, probe_doi_bloom_filter
from papertone.operators import estimates
from papertone.plans.defaults import KEYWORD, START, STORE_END
from papertone.sources.data_folder import read_spread, read_table, table_path
from papertone.sources.store import sample_store
from papertone.storage.scratch import new_scratch_path


def approx_word_cloud(
    spark: SparkSession, data_dir: str, *, error: float = 1e-4
) -> DataFrame:
    """Build the word cloud from approximate counts, each accurate to within `error` times the total word count."""
    works = read_spread(spark, data_dir, "stored_works")
    stop_words = read_table(spark, data_dir, "stop_words")
    return estimates.estimated_cloud(works, stop_words, error=error)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct work count and vocabulary size per creation month, per year and overall."""
    return estimates.distinct_counts(read_spread(spark, data_dir, "stored_works"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly score quantiles, since a few very long abstracts can dominate a mean."""
    works = read_spread(spark, data_dir, "stored_works")
    lexicon = read_table(spark, data_dir, "lexicon")
    return estimates.score_quantiles(works, lexicon)


def sampled_sentiment_series(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = STORE_END,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate a keyword's yearly sentiment from a seeded random sample of the store (10% by default)."""
    sample = sample_store(spark, table_path(data_dir, "stored_works"), fraction, seed)
    return estimates.yearly_preview(
        sample, keyword, start, end, read_table(spark, data_dir, "lexicon")
    )


def approx_known_dois(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the stored DOIs and check the landed DOIs against it."""
    output = output or new_scratch_path(spark, "known-dois")
    save_doi_bloom_filter(read_table(spark, data_dir, "stored_works"), output)
    return probe_doi_bloom_filter(read_table(spark, data_dir, "landed_records"), output)
