"""Normalization, filtering and data quality queries for parsed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.functions.dates import DateLike
from papertone.jobs.loads import flatten_landed_records
from papertone.operators import filters, normalize, record_quality
from papertone.plans.defaults import START
from papertone.sources.data_folder import read_raw_feeds, read_table
from papertone.storage.scratch import new_scratch_path


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_records")


def normalize_landed_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Normalize each record using its feed's rules and quarantine records that do not yield a valid work."""
    return flatten_landed_records(
        _read_records(spark, data_dir), output or new_scratch_path(spark, "quarantine")
    )


def normalize_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all landed records using the dump rules."""
    return normalize.normalize_dump(_read_records(spark, data_dir))


def normalize_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all landed records that have a DOI using the backfill rules."""
    return normalize.normalize_backfill(_read_records(spark, data_dir))


def normalize_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all landed records that have a DOI using the daily feed rules."""
    return normalize.normalize_daily(_read_records(spark, data_dir))


def first_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's first title."""
    return normalize.first_title(_read_records(spark, data_dir)).select(
        "record_id", "title"
    )


def flatten_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each record's authors into a single string."""
    return normalize.flatten_authors(_read_records(spark, data_dir)).select(
        "record_id", "authors"
    )


def strip_jats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip JATS tags from each record's abstract."""
    return normalize.strip_jats(_read_records(spark, data_dir)).select(
        "record_id", "abstract"
    )


def jats_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JATS paragraphs from each record's abstract, separated by newlines."""
    return normalize.jats_paragraphs(_read_records(spark, data_dir)).select(
        "record_id", "abstract"
    )


def date_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's creation date from its timestamp string (dump rule)."""
    return normalize.date_from_text(_read_records(spark, data_dir)).select(
        "record_id", "creation_date"
    )


def date_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each record's creation date from its year, month and day (backfill rule)."""
    return normalize.date_from_parts(_read_records(spark, data_dir)).select(
        "record_id", "creation_date"
    )


def date_from_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's creation date from a valid ISO timestamp (daily feed rule)."""
    return normalize.date_from_iso(_read_records(spark, data_dir)).select(
        "record_id", "creation_date"
    )


def filter_updated(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = START,
    end: DateLike = "2024-07-15",
    since: DateLike = "2024-07-01"
) -> DataFrame:
    """Filter records by update date, both within an inclusive range (backfill) and from `since` on (daily feed)."""
    records = _read_records(spark, data_dir).select(
        "record_id", "feed", "update_date", "doi"
    )
    records_in_range = filters.filter_updated(records, start, end).select(
        F.lit("closed").alias("selection"), "*"
    )
    return records_in_range.union(
        filters.filter_updated(records, since).select(F.lit("open"), "*")
    )


def abstract_rules_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both abstract cleaning rules to show where the daily feed loses or changes text."""
    return record_quality.compare_abstract_rules(_read_records(spark, data_dir))


def date_rules_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all three creation date parsing rules to show where the feeds disagree."""
    return record_quality.compare_date_rules(_read_records(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records missing each field, per feed and harvest month."""
    return record_quality.missing_fields(_read_records(spark, data_dir))


def item_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys of each feed's raw items to detect schema drift and fields that are never ingested."""
    return record_quality.profile_item_keys(*read_raw_feeds(spark, data_dir))
