"""Daily incremental load from the works API into the store, with catch-up for missed days."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone import schemas
from papertone.functions.dates import DateLike
from papertone.jobs.loads import (
    LoadReport,
    parse_and_stage_responses,
    parse_offset_feed,
)
from papertone.operators.offset_runs import run_extents
from papertone.sources.api import WorksApi, day_slices, harvest_by_offset, pass_id
from papertone.sources.csv_files import append_csv
from papertone.storage.scratch import staged
from papertone.storage.tables import VersionedTable

logger = logging.getLogger(__name__)

# Maps an optional watermark date and the current time to the available runs `(run_id, update_date, narrow_by)`.
ResponseFetcher = Callable[[date | None, datetime], DataFrame]

JOURNAL_SCHEMA = (
    "run_id bigint, update_date date, complete boolean, load_no int, fetched_since date"
)


def make_daily_fetcher(
    spark: SparkSession,
    start_date: DateLike | None = None,
    narrow_by: Sequence[str] = (),
) -> ResponseFetcher:
    """Return a function that lists live API runs for each day since the watermark, with new run IDs every day.

    The watermark date is fetched again because that day had not ended when it was recorded. The initial load
    starts at `start_date`, which defaults to today.
    """

    def list_runs(watermark: date | None, now: datetime) -> DataFrame:
        slices_df = day_slices(
            spark, watermark or start_date or now.date(), now.date(), narrow_by
        )
        return slices_df.withColumn("run_id", pass_id(F.lit(str(now.date()))))

    return list_runs


def extract_load_number(source_file: Column | str) -> Column:
    """Extract the daily load number from a CSV file name, or null for files from other writers."""
    return F.regexp_extract(source_file, r"_daily-(\d+)-\d+_", 1).try_cast("int")


@dataclass(frozen=True)
class DailyFeed:
    """Appends updated works to `store` as CSV. The `state` folder holds each load's responses and a journal.

    A load lands its responses, appends their works, and then records its runs in the journal. Each step is
    idempotent, so the next call resumes an interrupted load from its landed responses.
    """

    spark: SparkSession
    api: WorksApi
    offer: ResponseFetcher
    store: str
    state: str
    quarantine: str

    @property
    def _landed(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.state}/responses", schemas.OFFSET_RESPONSES
        )

    @property
    def _journal(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.state}/journal", JOURNAL_SCHEMA)

    def runs(self) -> DataFrame:
        """Return every loaded run with its update date, completion flag, load number and prior watermark."""
        return self._journal.read()

    def last_complete_day(self) -> date | None:
        """Return the watermark for the next load: the latest update date of any completed run."""
        return self.runs().where("complete").agg(F.max("update_date")).first()[0]

    def load(self, now: datetime) -> list[LoadReport]:
        """Fetch and append available runs that no earlier load fetched. Record abandoned runs in the quarantine.

        Returns one report per completed load: none if a load already ran at `now` or later, and two if an
        interrupted load had to be resumed first.
        """
        load_tag, reports = f"{now:%Y%m%d%H%M%S}", []
        if self._landed.latest_tag() != self._journal.latest_tag():
            reports.append(self._append_landed())
        if load_tag > (self._journal.latest_tag() or ""):
            new_runs_df = self.offer(self.last_complete_day(), now).join(
                self.runs(), "run_id", "left_anti"
            )
            self._landed.publish(
                harvest_by_offset(staged(new_runs_df), self.api), load_tag
            )
            reports.append(self._append_landed())
        return reports

    def _append_landed(self) -> LoadReport:
        version = self._landed.current()
        watermark = self.last_complete_day()
        parsed_df = parse_and_stage_responses(self._landed.read(version))
        load_name = f"daily-{version.number}-{version.tag}"
        extents_df = staged(run_extents(parsed_df))
        append = partial(append_csv, path=self.store, load=load_name)
        report = parse_offset_feed(parsed_df, extents_df).write(
            append, self.quarantine, load_name
        )
        entries_df = extents_df.select(
            "run_id",
            "update_date",
            "complete",
            F.lit(version.number),
            F.lit(watermark).cast("date"),
        )
        self._journal.publish(self.runs().union(entries_df), version.tag)
        logger.info("daily load %d, since %s: %s", version.number, watermark, report)
        return report
