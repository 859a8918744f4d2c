"""Raw feed ingestion. Each query runs a load, then reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone import schemas
from papertone.functions.columns import total
from papertone.functions.dates import DateLike
from papertone.jobs import loads
from papertone.jobs.resumable_backfill import ResumableBackfill
from papertone.operators.clouds import build_cloud, frequencies_with_subset
from papertone.operators.filters import matching_works
from papertone.operators.normalize import FEEDS
from papertone.operators.scoring import mean_score, sentiment_totals
from papertone.operators.tokens import tokenize
from papertone.operators.versions import current_works_with_counts
from papertone.plans.defaults import BACKFILL_END, DAILY_END, KEYWORD, START
from papertone.sources import dumps, pages
from papertone.sources.csv_files import read_csv_folder, parse_csv_bodies
from papertone.sources.data_folder import read_raw_feeds, read_spread, read_table
from papertone.sources.mixed_folder import normalize_work_columns
from papertone.sources.store import read_store, read_store_with_origin
from papertone.storage.quarantine import Quarantine
from papertone.storage.scratch import new_scratch_path
from papertone.storage.tables import publish_table
from papertone.streaming.replay import prepare_shared_folder


def dump_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the dump files as normalized works, with one Parquet output per source file."""
    output = output or new_scratch_path(spark, "dump")
    loads.load_dump_files(
        read_spread(spark, data_dir, "dump_files"),
        f"{output}/works",
        f"{output}/quarantine",
    )
    return dumps.read_parquet_per_source(spark, f"{output}/works").drop("load_no")


def dump_rerun_replace(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the dump files, then the corrected files, overwriting only outputs with the same source file name."""
    output = output or new_scratch_path(spark, "dump")
    for load_no, table in enumerate(("dump_files", "dump_reissues"), start=1):
        loads.load_dump_files(
            read_spread(spark, data_dir, table),
            f"{output}/works",
            f"{output}/quarantine",
            load_no,
        )
    return dumps.read_parquet_per_source(spark, f"{output}/works").drop(
        "authors", "abstract"
    )


def backfill_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = START,
    end: DateLike = BACKFILL_END,
    output: str | None = None,
) -> DataFrame:
    """Append the works of every cursor-paginated harvest in an update date range to the store."""
    output = output or new_scratch_path(spark, "backfill")
    responses = read_table(spark, data_dir, "cursor_pages")
    loads.load_backfill(
        responses, start, end, f"{output}/store", f"{output}/quarantine"
    )
    return normalize_work_columns(
        read_store_with_origin(spark, f"{output}/store"), "harvest_id", "update_date"
    )


def daily_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    since: DateLike | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append the works of every offset-paginated daily run to a folder as headerless CSV."""
    output = output or new_scratch_path(spark, "daily")
    loads.load_daily(
        read_table(spark, data_dir, "offset_pages"),
        since,
        f"{output}/csv",
        f"{output}/quarantine",
    )
    return normalize_work_columns(read_csv_folder(spark, f"{output}/csv"))


def backfill_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_at: str = "2024-08-01 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Stop a backfill at fetch time `stop_at`, resume it from its saved cursors and report progress per harvest."""
    output = output or new_scratch_path(spark, "backfill")
    parsed_responses = loads.parse_and_stage_responses(
        read_table(spark, data_dir, "cursor_pages")
    )
    backfill = ResumableBackfill(
        spark, f"{output}/store", f"{output}/journal", f"{output}/quarantine"
    )
    backfill.run(parsed_responses, until=stop_at)
    backfill.run(parsed_responses)
    return backfill.progress(parsed_responses, stopped_run=1)


def mixed_folder_import(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Import the store's Parquet rows and the daily CSV files into one typed table."""
    output = output or new_scratch_path(spark, "import")
    csv_records = parse_csv_bodies(read_table(spark, data_dir, "csv_batches"))
    stored_works = read_table(spark, data_dir, "stored_works")
    return loads.import_both_formats(
        stored_works, csv_records, f"{output}/works", f"{output}/quarantine"
    )


def ingest_rejects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine and list every file, response and item that cannot be loaded, with its rejection reason."""
    output = output or new_scratch_path(spark, "quarantine")
    loads.quarantine_raw_input(*read_raw_feeds(spark, data_dir), output)
    return Quarantine(spark, output).rejects().drop("content")


def unwrap_api_pages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the raw items of all landed pages to a table and return them with their source metadata."""
    backfill_items, daily_items = (
        pages.unwrap_api_pages(read_table(spark, data_dir, table)).withColumn(
            "feed", F.lit(feed)
        )
        for feed, table in (("backfill", "cursor_pages"), ("daily", "offset_pages"))
    )
    return publish_table(
        backfill_items.union(daily_items), output or new_scratch_path(spark, "items")
    ).select(
        "feed",
        "response_id",
        "item_no",
        "update_date",
        "doi",
        "abstract",
        "created.date_time",
        F.coalesce(F.array_size("title"), F.lit(0)).alias("n_titles"),
        F.coalesce(F.array_size("author"), F.lit(0)).alias("n_authors"),
    )


def feeds_to_shared_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    load: str = "feeds",
) -> DataFrame:
    """Load all three feeds alongside the existing Parquet and CSV files and return each work's latest version.

    The data folder is read-only, so its stored works and CSV files are first staged under `output`.
    """
    output = output or new_scratch_path(spark, "shared")
    works_path = f"{output}/works"
    quarantine_path = f"{output}/quarantine"
    prepare_shared_folder(spark, data_dir, works_path)
    _, *responses = read_raw_feeds(spark, data_dir)
    dump_files = read_spread(spark, data_dir, "dump_files")
    reports = loads.load_shared_folder(
        dump_files, *responses, works_path, quarantine_path, load, START, BACKFILL_END
    )
    # After a restart, the daily files come from a previous run and are validated like any other input.
    current_load = f"{load}-daily" if reports["daily"].records_added else None
    works = read_store(
        spark, works_path, quarantine=quarantine_path, own_load=current_load
    )
    latest_works = current_works_with_counts(
        normalize_work_columns(works, "update_date")
    )
    return latest_works.select(*schemas.WORK_COLUMNS, "update_date", "n_deliveries")


def _load_feeds(
    spark: SparkSession, data_dir: str, output: str | None, load: str
) -> str:
    output = output or new_scratch_path(spark, "feeds")
    store_path = f"{output}/store"
    loads.load_all_feeds(
        *read_raw_feeds(spark, data_dir),
        store_path,
        f"{output}/quarantine",
        load,
        START,
        BACKFILL_END,
    )
    return store_path


def feeds_to_sentiment_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = "2020-01-01",
    end: DateLike = DAILY_END,
    output: str | None = None,
    load: str = "feeds",
) -> DataFrame:
    """Load all three feeds into a new store and return a keyword's daily sentiment with work counts per feed."""
    works = read_store_with_origin(spark, _load_feeds(spark, data_dir, output, load))
    matches = matching_works(works, keyword, start, end)
    totals = sentiment_totals(
        matches, read_table(spark, data_dir, "lexicon"), "creation_date", "feed"
    )
    return totals.groupBy("creation_date").agg(
        *(
            total(F.when(F.col("feed") == feed, F.col("n_works"))).alias(f"n_{feed}")
            for feed in FEEDS
        ),
        mean_score(F.sum("score_sum"), F.sum("n_works")).alias("sentiment"),
    )


def feeds_to_word_cloud(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    load: str = "feeds",
) -> DataFrame:
    """Append all three feeds to the existing store and refresh the word cloud, including each word's previous count.

    The data folder is read-only, so its files are read in place and unioned with those appended to `output`.
    """
    existing = read_spread(spark, data_dir, "stored_works").withColumn(
        "is_earlier", F.lit(True)
    )
    appended = read_store(spark, _load_feeds(spark, data_dir, output, load)).withColumn(
        "is_earlier", F.lit(False)
    )
    stop_words = read_table(spark, data_dir, "stop_words")
    counts = frequencies_with_subset(
        tokenize(existing.unionByName(appended)), stop_words, F.col("is_earlier")
    )
    return build_cloud(counts.withColumnRenamed("part_frequency", "frequency_before"))
