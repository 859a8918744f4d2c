"""Store maintenance jobs and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from papertone.jobs import current_table
from papertone.jobs.compaction import compact_store
from papertone.operators import store_quality
from papertone.operators.filters import parse_creation_date
from papertone.operators.versions import CONTENT, current_works, version_history
from papertone.sources.data_folder import read_spread, read_table
from papertone.storage.scratch import new_scratch_path
from papertone.storage.tables import publish_table


def _read_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_works")


def latest_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored works to the latest version of each DOI, keeping all rows without a DOI."""
    return parse_creation_date(current_works(_read_works(spark, data_dir)))


def store_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the table of current versions and upsert the newly landed backfill records into it."""
    output = output or new_scratch_path(spark, "current")
    current_table.build_current_table(_read_works(spark, data_dir), f"{output}/works")
    records = read_table(spark, data_dir, "landed_records")
    current_table.merge_backfill_records(
        records, f"{output}/works", f"{output}/quarantine"
    )
    return (
        current_table.get_current_table(spark, f"{output}/works")
        .read()
        .select(*current_table.COLUMNS)
    )


def store_compact(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact the store into one typed table partitioned by creation month, and return monthly control totals."""
    return compact_store(
        _read_works(spark, data_dir), output or new_scratch_path(spark, "compact")
    )


def work_version_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each DOI's version history (SCD Type 2), and return each version's validity range and changed columns."""
    history = version_history(_read_works(spark, data_dir))
    return publish_table(history, output or new_scratch_path(spark, "history")).drop(
        *CONTENT
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and first-seen DOIs in each ingested batch."""
    return store_quality.ingest_counts(_read_works(spark, data_dir))


def preview_works(
    spark: SparkSession, data_dir: str, *, n: int = store_quality.PREVIEW_ROWS
) -> DataFrame:
    """Return the first `n` rows for each harvest date, using a deterministic ordering."""
    return store_quality.preview_works(_read_works(spark, data_dir), n)


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the DOIs shared by the store and the landed feeds, to show how many an append would duplicate."""
    return store_quality.feed_overlap(
        _read_works(spark, data_dir), read_table(spark, data_dir, "landed_records")
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between creation and harvest dates, to show how far back a refresh affects the charts."""
    return store_quality.arrival_lag(_read_works(spark, data_dir))


def leftover_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markup tags and entities that remain in stored titles and abstracts after cleaning."""
    return store_quality.find_residual_markup(
        read_spread(spark, data_dir, "stored_works")
    )


def doi_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DOIs stored with case or whitespace variants, which are counted as separate works."""
    return store_quality.find_doi_variants(_read_works(spark, data_dir))
