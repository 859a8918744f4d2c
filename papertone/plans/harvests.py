"""Audits that check landed harvests for completeness and identify what to refetch."""

from pyspark.sql import DataFrame, SparkSession

from papertone.functions.dates import DateLike
from papertone.operators.cursor_chains import (
    cursor_links,
    follow_cursors,
    summarize_harvests,
)
from papertone.operators.offset_runs import audit_runs, catch_up_days, run_extents
from papertone.plans.defaults import DAILY_END, DAILY_START
from papertone.sources.data_folder import read_table
from papertone.sources.pages import DOI_ONLY, DOI_ONLY_SCHEMA
from papertone.storage.scratch import staged


def _read_page_metadata(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Parse pagination fields and DOIs from the responses, drop the raw bodies and stage the result."""
    return staged(
        DOI_ONLY_SCHEMA(read_table(spark, data_dir, table), DOI_ONLY).drop("body")
    )


def cursor_harvest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each cursor chain and report whether its harvest completed or ended early."""
    responses = _read_page_metadata(spark, data_dir, "cursor_pages")
    return summarize_harvests(responses, follow_cursors(cursor_links(responses)))


def offset_harvest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each daily run for missing pages, changes in the reported total and duplicate works."""
    responses = _read_page_metadata(spark, data_dir, "offset_pages")
    return audit_runs(responses, staged(run_extents(responses)))


def daily_catch_up_days(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = DAILY_START,
    end: DateLike = DAILY_END
) -> DataFrame:
    """Find the dates with a skipped or incomplete daily harvest, and the date to refetch from."""
    return catch_up_days(
        run_extents(_read_page_metadata(spark, data_dir, "offset_pages")), start, end
    )
