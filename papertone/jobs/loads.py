"""Load jobs for the three feeds: normalize and write their works, and quarantine invalid input."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from papertone.functions.dates import DateLike
from papertone.operators.cursor_chains import (
    cursor_links,
    follow_cursors,
    summarize_harvests,
)
from papertone.operators.filters import filter_updated
from papertone.operators.normalize import (
    is_loadable,
    normalize,
    normalize_dump,
    normalize_feed,
)
from papertone.operators.offset_runs import run_extents, visited_offsets
from papertone.session import run_concurrently
from papertone.sources import dumps, pages
from papertone.sources.csv_files import append_csv
from papertone.sources.json_bodies import explode_items
from papertone.sources.mixed_folder import (
    MIXED_WORKS_SCHEMA,
    MixedFolder,
    csv_rejects,
    union_formats,
)
from papertone.sources.store import append_parquet
from papertone.storage.quarantine import Quarantine, as_rejects
from papertone.storage.scratch import staged
from papertone.storage.tables import VersionedTable

logger = logging.getLogger(__name__)

# The first update date that the dump does not cover.
BACKFILL_START = "2021-07-01"


@dataclass(frozen=True)
class LoadReport:
    """Record counts for one load. Rerunning a completed load reports zeros."""

    records_added: int
    rejected: int
    incomplete_harvests: int = 0


@dataclass(frozen=True)
class ParsedFeed:
    """A feed's input split into normalized works, rejects and, for paginated feeds, incomplete harvests."""

    feed: str
    works: DataFrame
    rejects: DataFrame
    incomplete: DataFrame | None = None

    def write(
        self,
        write_works: Callable[[DataFrame], int],
        quarantine: str,
        load: str | None = None,
    ) -> LoadReport:
        """Write the works with `write_works`, and quarantine the rejects and incomplete harvests."""
        quarantine_store = Quarantine(self.works.sparkSession, quarantine)
        actions = [
            partial(write_works, self.works),
            partial(quarantine_store.add, self.rejects, load),
        ]
        if self.incomplete is not None:
            actions.append(
                partial(quarantine_store.add_incomplete, self.incomplete, load)
            )
        report = LoadReport(*run_concurrently(quarantine_store.spark, *actions))
        logger.info("%s load: %s", self.feed, report)
        return report

    def append_to(
        self, store: str, quarantine: str, load: str | None = None
    ) -> LoadReport:
        """Append the works to a Parquet store. Idempotent when a `load` name is given."""
        return self.write(
            partial(append_parquet, path=store, load=load), quarantine, load
        )


def extract_page_works(parsed_pages: DataFrame, feed: str) -> DataFrame:
    """Extract normalized works and their lineage from parsed pages. Each harvest or run is one batch in the store."""
    harvest_col = {"backfill": "harvest_id", "daily": "run_id"}[feed]
    lineage_cols = (
        F.lit(feed).alias("feed"),
        F.col(harvest_col).alias("harvest_id"),
        F.concat_ws("-", F.lit(feed), harvest_col).alias("source_file"),
    )
    return normalize_feed(
        explode_items(parsed_pages, *lineage_cols, "response_id", "update_date"), feed
    )


def filter_visited_pages(parsed: DataFrame, visited: DataFrame) -> DataFrame:
    """Keep the non-empty responses reached by pagination. The deduplication and the join share one shuffle."""
    return pages.deduplicate_responses(parsed.where(F.col("n_items") > 0)).join(
        visited, "response_id", "left_semi"
    )


def parse_and_stage_responses(responses: DataFrame) -> DataFrame:
    """Parse each body once and stage the result, so that pagination can be replayed from a few columns."""
    return staged(pages.with_rejects(pages.DOI_ONLY_SCHEMA(responses)))


def _find_unreadable_files(files: DataFrame) -> DataFrame:
    return dumps.dump_rejects(dumps.parse_dump_files(files, pages.DOI_ONLY))


def dump_delivery(files: DataFrame) -> ParsedFeed:
    """Parse `(file_name, body)` rows into works, rejecting unreadable files."""
    works = normalize_dump(dumps.dump_items(dumps.parse_dump_files(files))).withColumn(
        "feed", F.lit("dump")
    )
    return ParsedFeed("dump", works, _find_unreadable_files(files))


def backfill_delivery(
    responses: DataFrame, start: DateLike = BACKFILL_START, end: DateLike | None = None
) -> ParsedFeed:
    """Parse the cursor-paginated harvests for a range of update dates."""
    parsed = parse_and_stage_responses(filter_updated(responses, start, end))
    visited = staged(follow_cursors(cursor_links(parsed)))
    incomplete = summarize_harvests(parsed, visited).where(F.col("ending") == "broken")
    return ParsedFeed(
        "backfill",
        extract_page_works(filter_visited_pages(parsed, visited), "backfill"),
        pages.response_rejects(parsed, "backfill"),
        incomplete.select(
            F.lit("backfill").alias("feed"),
            "harvest_id",
            F.col("missing_cursor").alias("missing_page"),
        ),
    )


def daily_delivery(responses: DataFrame, since: DateLike | None = None) -> ParsedFeed:
    """Parse the offset-paginated runs for update dates from `since` onward, or for all dates if it is omitted."""
    parsed = parse_and_stage_responses(
        responses if since is None else filter_updated(responses, since)
    )
    return parse_offset_feed(parsed, staged(run_extents(parsed)))


def parse_offset_feed(parsed: DataFrame, extents: DataFrame) -> ParsedFeed:
    """Build the daily feed from validated responses and the offset extent of each run."""
    incomplete = extents.where(~F.col("complete")).select(
        F.lit("daily").alias("feed"),
        F.col("run_id").alias("harvest_id"),
        F.col("end_offset").cast("string").alias("missing_page"),
    )
    works = extract_page_works(
        filter_visited_pages(parsed, visited_offsets(parsed, extents)), "daily"
    )
    return ParsedFeed(
        "daily", works, pages.response_rejects(parsed, "daily"), incomplete
    )


def load_dump_files(
    files: DataFrame, output: str, quarantine: str, load_no: int = 1
) -> LoadReport:
    """Write one Parquet output per readable dump file, overwriting any previous output for that file.

    A file with an empty item list clears its output. An unreadable file changes no output and is quarantined by name.
    """

    def write_works(works: DataFrame) -> int:
        observation = Observation()
        dumps.write_parquet_per_source(
            works.observe(observation, F.count("doi").alias("rows")), output
        )
        return observation.get["rows"]

    readable = dumps.parse_dump_files(files).where(F.col("failure").isNull())
    works = normalize_dump(
        explode_items(
            readable, "source_file", F.lit(load_no).alias("load_no"), outer=True
        )
    )
    with_placeholders = works.withColumn(
        "doi", F.when(F.col("item_no").isNotNull(), F.col("doi"))
    )
    return ParsedFeed("dump", with_placeholders, _find_unreadable_files(files)).write(
        write_works, quarantine
    )


def load_dump_folder(
    spark: SparkSession, folder: str, output: str, quarantine: str, load_no: int = 1
) -> LoadReport:
    """Load the `*.json` files in a folder, non-recursively."""
    return load_dump_files(
        dumps.read_dump_files(spark, folder), output, quarantine, load_no
    )


def load_backfill(
    responses: DataFrame,
    start: DateLike,
    end: DateLike | None,
    store: str,
    quarantine: str,
    load: str | None = None,
) -> LoadReport:
    """Append the works of all cursor harvests in a range of update dates to the store."""
    return backfill_delivery(responses, start, end).append_to(store, quarantine, load)


def load_daily(
    responses: DataFrame,
    since: DateLike | None,
    folder: str,
    quarantine: str,
    load: str | None = None,
) -> LoadReport:
    """Append the works of all daily runs with update dates from `since` onward to a folder, as headerless CSV."""
    return daily_delivery(responses, since).write(
        partial(append_csv, path=folder, load=load), quarantine, load
    )


def load_all_feeds(
    files: DataFrame,
    cursor_responses: DataFrame,
    offset_responses: DataFrame,
    store: str,
    quarantine: str,
    load: str,
    backfill_start: DateLike = BACKFILL_START,
    backfill_end: DateLike | None = None,
) -> dict[str, LoadReport]:
    """Append all three feeds to one store concurrently. Rerunning with the same `load` is idempotent."""
    parsers = {
        "dump": partial(dump_delivery, files),
        "backfill": partial(
            backfill_delivery, cursor_responses, backfill_start, backfill_end
        ),
        "daily": partial(daily_delivery, offset_responses),
    }

    def load_feed(feed: str) -> LoadReport:
        return parsers[feed]().append_to(store, quarantine, f"{load}-{feed}")

    return dict(
        zip(
            parsers,
            run_concurrently(
                files.sparkSession, *(partial(load_feed, feed) for feed in parsers)
            ),
        )
    )


def load_shared_folder(
    files: DataFrame,
    cursor_responses: DataFrame,
    offset_responses: DataFrame,
    folder: str,
    quarantine: str,
    load: str,
    backfill_start: DateLike = BACKFILL_START,
    backfill_end: DateLike | None = None,
) -> dict[str, LoadReport]:
    """Load each feed in its own layout into one folder: per-file outputs, appended Parquet and appended CSV.

    Existing files are preserved, and rerunning with the same `load` is idempotent.
    """
    date_range = (backfill_start, backfill_end)
    paths = (folder, quarantine)
    actions = {
        "dump": partial(load_dump_files, files, *paths),
        "backfill": partial(
            load_backfill, cursor_responses, *date_range, *paths, f"{load}-backfill"
        ),
        "daily": partial(load_daily, offset_responses, None, *paths, f"{load}-daily"),
    }
    return dict(zip(actions, run_concurrently(files.sparkSession, *actions.values())))


def quarantine_raw_input(
    files: DataFrame,
    cursor_responses: DataFrame,
    offset_responses: DataFrame,
    quarantine: str,
    load: str | None = None,
) -> int:
    """Validate all files and responses without loading them, quarantine the rejects, and return the reject count."""
    rejects = [_find_unreadable_files(files)]
    for feed, responses in (
        ("backfill", cursor_responses),
        ("daily", offset_responses),
    ):
        validated = pages.with_rejects(pages.DOI_ONLY_SCHEMA(responses, pages.DOI_ONLY))
        rejects.append(pages.response_rejects(validated, feed))
    return Quarantine(files.sparkSession, quarantine).add(
        reduce(DataFrame.unionByName, rejects), load
    )


def flatten_landed_records(
    records: DataFrame, quarantine: str, load: str | None = None
) -> DataFrame:
    """Normalize decoded records according to their `feed`, and quarantine those with no DOI or an unknown feed."""
    feed = F.col("feed")
    reason = F.when(F.col("doi").isNull(), "missing_doi").otherwise("unknown_feed")
    rejects = as_rejects(
        records.where(~is_loadable(feed)), feed, F.col("record_id"), reason
    )
    Quarantine(records.sparkSession, quarantine).add(rejects, load)
    return normalize(records, feed)


def import_both_formats(
    parquet_rows: DataFrame, csv_records: DataFrame, output: str, quarantine: str
) -> DataFrame:
    """Write Parquet rows and CSV records as one typed table, quarantine malformed records, and return the table."""
    spark = parquet_rows.sparkSession
    table = VersionedTable(spark, output, MIXED_WORKS_SCHEMA)
    version, _ = run_concurrently(
        spark,
        partial(table.publish, union_formats(parquet_rows, csv_records)),
        partial(Quarantine(spark, quarantine).add, csv_rejects(csv_records)),
    )
    return table.read(version)


def import_mixed_folder(
    spark: SparkSession, folder: str, output: str, quarantine: str
) -> DataFrame:
    """Import a folder that contains both Parquet and headerless CSV files."""
    source = MixedFolder(spark, folder)
    if source.is_at(output):
        raise ValueError("a folder cannot be imported into itself; compact it instead")
    return import_both_formats(*source.by_format(), output, quarantine)
