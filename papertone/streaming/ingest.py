"""Streaming jobs over landed API responses: daily ingestion, a live sentiment series, and harvest monitoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from papertone.functions.columns import total
from papertone.functions.text import tokenize_keyword
from papertone.jobs.loads import ParsedFeed, extract_page_works
from papertone.operators.filters import filter_keyword
from papertone.operators.scoring import sentiment_totals
from papertone.operators.series import period_start
from papertone.session import run_concurrently
from papertone.sources.pages import (
    DOI_ONLY,
    is_valid_page,
    DOI_ONLY_SCHEMA,
    response_rejects,
    with_rejects,
)
from papertone.storage.scratch import cached
from papertone.storage.tables import VersionedTable
from papertone.streaming.batches import (
    publish_once,
    start_stream,
    deduplicate_within_partitions,
    deduplicate_stream,
)
from papertone.streaming.charts import (
    SERIES_REFRESH_INTERVAL,
    TOTALS_SCHEMA,
    add_totals,
)

LANDING_POLL_INTERVAL = "1 minute"


def monthly_series_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of `stream_ingest_with_series`."""
    return VersionedTable(spark, path, f"creation_month date, {TOTALS_SCHEMA}")


def harvest_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of `stream_response_counts`."""
    counts_schema = "n_responses bigint, n_failed bigint, n_empty bigint, n_items bigint, n_without_doi bigint"
    return VersionedTable(
        spark, path, f"feed string, fetch_date date, fetch_hour int, {counts_schema}"
    )


def _parse_new_responses(responses: DataFrame) -> DataFrame:
    return deduplicate_stream(
        with_rejects(DOI_ONLY_SCHEMA(deduplicate_within_partitions(responses)))
    )


def _build_delivery(validated_df: DataFrame, feed: str) -> ParsedFeed:
    return ParsedFeed(
        feed,
        extract_page_works(validated_df, feed),
        response_rejects(validated_df, feed),
    )


def stream_ingest(
    responses: DataFrame,
    store: str,
    quarantine: str,
    checkpoint: str,
    feed: str = "daily",
    every: str | None = LANDING_POLL_INTERVAL,
) -> StreamingQuery:
    """Flatten the newly landed pages of a paginated feed and append their works to the store, exactly once.

    Every page is ingested, regardless of its position in the pagination sequence. Unparseable responses and items
    without a DOI are quarantined.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            _build_delivery(batch_df, feed).append_to(store, quarantine, batch_name)

    return start_stream(
        _parse_new_responses(responses), process_batch, checkpoint, every
    )


def stream_ingest_with_series(
    responses: DataFrame,
    keyword: str,
    lexicon: DataFrame,
    store: str,
    quarantine: str,
    output: str,
    checkpoint: str,
    every: str | None = SERIES_REFRESH_INTERVAL,
) -> StreamingQuery:
    """Ingest daily pages and update a keyword's monthly series in the same micro-batch to keep them consistent."""
    spark = responses.sparkSession
    table = monthly_series_table(spark, output)
    month = period_start("month").alias("creation_month")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            parsed_feed = _build_delivery(batch_df, "daily")
            matched_df = filter_keyword(
                parsed_feed.works.where(F.col("creation_date").isNotNull()), keyword
            )
            run_concurrently(
                spark,
                partial(parsed_feed.append_to, store, quarantine, batch_name),
                partial(
                    add_totals,
                    table,
                    sentiment_totals(matched_df, lexicon, month),
                    ["creation_month"],
                    batch_name,
                ),
            )

    return start_stream(
        _parse_new_responses(responses),
        process_batch,
        checkpoint,
        every,
        arguments=tokenize_keyword(keyword),
    )


def _get_response_outcomes(responses: DataFrame, feed: str) -> DataFrame:
    return DOI_ONLY_SCHEMA(deduplicate_within_partitions(responses), DOI_ONLY).select(
        F.lit(feed).alias("feed"),
        "response_id",
        F.to_date("fetched_at").alias("fetch_date"),
        F.hour("fetched_at").alias("fetch_hour"),
        "failure",
        "n_items",
        F.array_size(F.filter("items", lambda item: item["DOI"].isNull())).alias(
            "n_without_doi"
        ),
    )


def stream_response_counts(
    cursor_responses: DataFrame,
    offset_responses: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = LANDING_POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain running counts of responses, failures and items per feed and hour. Response bodies are not shuffled."""
    outcomes_df = _get_response_outcomes(cursor_responses, "backfill").unionByName(
        _get_response_outcomes(offset_responses, "daily")
    )
    counts_df = (
        deduplicate_stream(outcomes_df, ["feed", "response_id"])
        .groupBy("feed", "fetch_date", "fetch_hour")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(~is_valid_page()).alias("n_failed"),
            F.count_if(is_valid_page() & (F.col("n_items") == 0)).alias("n_empty"),
            total("n_items").alias("n_items"),
            total("n_without_doi").alias("n_without_doi"),
        )
    )
    table = harvest_counts_table(outcomes_df.sparkSession, output)
    return start_stream(
        counts_df, partial(publish_once, table), checkpoint, every, mode="complete"
    )
