"""A backfill that can resume from checkpointed cursors without skipping or duplicating pages."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.jobs.loads import (
    ParsedFeed,
    LoadReport,
    extract_page_works,
    filter_visited_pages,
)
from papertone.operators.cursor_chains import (
    FIRST_CURSOR,
    PAGE_KEY,
    cursor_links,
    follow_cursors,
)
from papertone.sources.pages import response_rejects
from papertone.sources.store import read_store_with_origin
from papertone.storage import files
from papertone.storage.commits import generate_write_name
from papertone.storage.tables import Version, VersionedTable

JOURNAL_SCHEMA = "run_no int, harvest_id bigint, page_no int, page_cursor string, response_id bigint, follow string"


@dataclass(frozen=True)
class ResumableBackfill:
    """Loads cursor harvests into a store over any number of runs.

    Each run first records the pages it will load, with their next cursors, in a write-ahead journal. It then
    appends their works, using the journal entry's tag in the load name. If the last entry is unfinished, the run
    completes it first, so the store ends up the same no matter where a run was interrupted.
    """

    spark: SparkSession
    store: str
    journal: str
    quarantine: str

    @property
    def _entries(self) -> VersionedTable:
        return VersionedTable(self.spark, self.journal, JOURNAL_SCHEMA)

    def loaded_pages(self) -> DataFrame:
        """Return the journaled pages of all runs. `page_no` starts at 1 within each harvest and run."""
        return self._entries.read(*self._entries.history())

    def run(self, parsed: DataFrame, until: datetime | str | None = None) -> LoadReport:
        """Load the remaining pages from the output of `parse_and_stage_responses`.

        With `until`, each harvest stops before its first page fetched at or after that time.
        """
        last_entry = next(self._entries.history(), None)
        if last_entry and not files.exists(self.spark, f"{last_entry.folder}/_LOADED"):
            if (
                not self._entries.read(last_entry)
                .join(parsed, "response_id", "left_anti")
                .isEmpty()
            ):
                raise ValueError(
                    "the stopped run cannot be completed, because some of its pages are not in the input"
                )
            self._load(parsed, last_entry)
        links = cursor_links(parsed)
        if until is not None:
            links = links.where(
                F.col("fetched_at") < F.lit(str(until)).cast("timestamp_ntz")
            )
        visited = self._go_on(links) if last_entry else follow_cursors(links)
        run_no = F.lit(last_entry.number + 1 if last_entry else 1).alias("run_no")
        entry = visited.select(run_no, *PAGE_KEY, "page_no", "response_id", "follow")
        return self._load(parsed, self._entries.publish(entry, generate_write_name()))

    def _go_on(self, links: DataFrame) -> DataFrame:
        """Resume from the checkpointed cursors. Loaded pages are excluded, so a chain that cycles back to one stops."""
        loaded = self.loaded_pages()
        cursors = loaded.groupBy("harvest_id").agg(
            F.max_by("follow", F.struct("run_no", "page_no")).alias("page_cursor")
        )
        remaining = links.join(loaded, PAGE_KEY, "left_anti").join(
            cursors.withColumn("is_saved", F.lit(True)), PAGE_KEY, "left"
        )
        return follow_cursors(
            remaining,
            F.col("is_saved").isNotNull() | (F.col("page_cursor") == FIRST_CURSOR),
        )

    def _load(self, parsed: DataFrame, entry: Version) -> LoadReport:
        pending = filter_visited_pages(parsed, self._entries.read(entry))
        parsed_feed = ParsedFeed(
            "backfill",
            extract_page_works(pending, "backfill"),
            response_rejects(pending, "backfill"),
        )
        report = parsed_feed.append_to(
            self.store, self.quarantine, f"backfill-{entry.tag}"
        )
        files.touch(self.spark, f"{entry.folder}/_LOADED")
        return report

    def progress(self, responses: DataFrame, stopped_run: int) -> DataFrame:
        """Report each harvest's progress through and after `stopped_run`: page counts, resume cursor and row counts."""
        loaded = self.loaded_pages()
        is_before_stop = F.col("run_no") <= stopped_run
        stored = read_store_with_origin(self.spark, self.store).where(
            F.col("feed") == "backfill"
        )
        row_counts = stored.groupBy("response_id").agg(F.count("*").alias("n_rows"))
        harvest_stats = (
            loaded.join(row_counts, "response_id", "left")
            .groupBy("harvest_id")
            .agg(
                F.count_if(is_before_stop).alias("pages_before"),
                F.count_if(~is_before_stop).alias("pages_after"),
                F.min_by(
                    "page_cursor",
                    F.when(~is_before_stop, F.struct("run_no", "page_no")),
                ).alias("resume_cursor"),
                F.sum(F.when(is_before_stop, F.col("n_rows"))).alias("rows_before"),
                F.sum("n_rows").alias("rows_final"),
            )
        )
        return (
            responses.select("harvest_id")
            .distinct()
            .join(harvest_stats, "harvest_id", "left")
            .fillna(0)
        )
