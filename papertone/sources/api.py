"""Fetch updated works from the works API in parallel on the executors.

A slice is one update date with an optional extra filter, which lets a high-volume date be split across
tasks. Every attempt is recorded as a response, in the schema that the batch and streaming loads expect.
"""

import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from http.client import HTTPException
from itertools import batched, count
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from papertone import schemas
from papertone.functions.dates import DateLike
from papertone.operators.cursor_chains import FIRST_CURSOR
from papertone.operators.offset_runs import PAGE_SIZE
from papertone.operators.series import calendar
from papertone.sources.pages import DOI_ONLY, is_valid_page, DOI_ONLY_SCHEMA
from papertone.storage.commits import generate_write_name
from papertone.storage.scratch import staged

# Sends one request with the given query parameters and returns (status, body), or (None, None) on a timeout.
Transport = Callable[[Mapping[str, object]], tuple[int | None, str | None]]

RESPONSES_PER_BATCH = 64

# An offset run rechecks its total result count after this many pages.
PAGES_PER_ROUND = 1_000


class HarvestError(RuntimeError):
    """Raised when a request has exhausted its retries."""


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends HTTP GET requests to the works endpoint at `url`."""

    url: str
    user_agent: str = "papertone"
    timeout_seconds: float = 60

    def __call__(self, params: Mapping[str, object]) -> tuple[int | None, str | None]:
        separator = "&" if "?" in self.url else "?"
        request = Request(
            f"{self.url}{separator}{urlencode(params)}",
            headers={"User-Agent": self.user_agent},
        )
        try:
            try:
                response = urlopen(request, timeout=self.timeout_seconds)
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode("utf-8", "replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class WorksApi:
    """Works API client with concurrency and retry settings.

    At most `connections` tasks send requests at a time. Retries use exponential backoff from `backoff_seconds`.
    If a request exhausts its `attempts`, the job fails; with `keep_going`, the slice is left incomplete instead.
    """

    transport: Transport
    page_size: int = PAGE_SIZE
    connections: int = 8
    attempts: int = 5
    backoff_seconds: float = 1.0
    keep_going: bool = False

    def fetch(
        self, day_slice: Mapping, **pagination: object
    ) -> tuple[list[dict], dict | None]:
        """Fetch one page of a slice with retries. Returns all responses and the page's message (None if all failed)."""
        day = day_slice["update_date"]
        filters = filter(
            None,
            (
                f"from-update-date:{day}",
                f"until-update-date:{day}",
                day_slice["narrow_by"],
            ),
        )
        params = {"filter": ",".join(filters), "rows": self.page_size, **pagination}
        responses = []
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status, body = self.transport(params)
            now = datetime.now(UTC).replace(tzinfo=None)
            responses.append(
                {
                    "update_date": day,
                    "fetched_at": now,
                    "http_status": status,
                    "body": body,
                }
            )
            if status == 200 and (message := _parse_message(body)) is not None:
                return responses, message
        if self.keep_going:
            return responses, None
        raise HarvestError(
            f"{params} failed {self.attempts} times, last with status {responses[-1]['http_status']}"
        )


def _parse_message(body: str | None) -> dict | None:
    try:
        document = json.loads(body or "")
    except ValueError:
        return None
    message = document.get("message") if isinstance(document, dict) else None
    return message if isinstance(message, dict) else {}


def day_slices(
    spark: SparkSession, start: DateLike, end: DateLike, narrow_by: Sequence[str] = ()
) -> DataFrame:
    """Return one slice per update date, or per date and extra filter (e.g. 'type:book'). Filters must not overlap."""
    filters = F.lit(list(narrow_by)).cast("array<string>")
    return calendar(spark, start, end, "update_date").withColumn(
        "narrow_by", F.explode_outer(filters)
    )


def pass_id(run_key: Column) -> Column:
    """Return a 62-bit ID for one pass over a slice. Response IDs increment from it, so tasks need no coordination."""
    return F.shiftrightunsigned(F.xxhash64(run_key, "update_date", "narrow_by"), 2)


def _with_pass_id(slices: DataFrame, name: str) -> DataFrame:
    """Add a generated pass ID as column `name`, unless that column already exists."""
    return (
        slices
        if name in slices.columns
        else slices.withColumn(name, pass_id(F.lit(generate_write_name())))
    )


def _execute_requests(
    requests: DataFrame,
    fetch: Callable[[dict], Iterable[dict]],
    schema: str,
    connections: int,
) -> DataFrame:
    """Run the requests in `connections` tasks. Responses are staged eagerly so later actions do not resend them."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (
            response
            for batch in batches
            for request in batch.to_pylist()
            for response in fetch(request)
        )
        for chunk in batched(responses, RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return staged(
        requests.repartition(connections)
        .sortWithinPartitions(*requests.columns)
        .mapInArrow(fetch_partition, schema)
    )


def _fetch_cursor_pages(api: WorksApi, harvest: dict) -> Iterator[dict]:
    ids = count(harvest["harvest_id"])
    cursor = FIRST_CURSOR
    seen_cursors = set()
    while cursor is not None and cursor not in seen_cursors:
        seen_cursors.add(cursor)
        attempts, message = api.fetch(harvest, cursor=cursor)
        for attempt in attempts:
            yield {
                "response_id": next(ids),
                "harvest_id": harvest["harvest_id"],
                "page_cursor": cursor,
                **attempt,
            }
        cursor = (
            message.get("next-cursor") if message and message.get("items") else None
        )


def harvest_by_cursor(slices: DataFrame, api: WorksApi) -> DataFrame:
    """Fetch each slice with cursor pagination until a page is empty. Pages are streamed out as they arrive."""
    harvests = _with_pass_id(slices, "harvest_id")
    return _execute_requests(
        harvests,
        partial(_fetch_cursor_pages, api),
        schemas.CURSOR_RESPONSES,
        api.connections,
    )


def _fetch_offset(api: WorksApi, page: dict) -> Iterator[dict]:
    first_id = page["run_id"] + page["page_offset"] // api.page_size * api.attempts
    for response_id, attempt in enumerate(
        api.fetch(page, offset=page["page_offset"])[0], first_id
    ):
        yield {
            "response_id": response_id,
            "run_id": page["run_id"],
            "page_offset": page["page_offset"],
            **attempt,
        }


def harvest_by_offset(slices: DataFrame, api: WorksApi) -> DataFrame:
    """Fetch each slice with offset pagination, distributing even a single slice's pages across all tasks.

    The first round requests offset 0 to get the total result count. Each later round requests the next offsets below
    the latest total. Offsets shift when the source changes, so prefer cursors for dates still receiving updates.
    """
    runs = _with_pass_id(slices, "run_id").withColumns(
        {"next": F.lit(0), "total": F.lit(1)}
    )
    rounds = []
    max_offset = (
        F.least("total", F.col("next") + PAGES_PER_ROUND * api.page_size) - 1
    ).cast("int")
    while not rounds or not runs.isEmpty():
        requests = runs.withColumn(
            "page_offset",
            F.explode(F.sequence("next", max_offset, F.lit(api.page_size))),
        )
        rounds.append(
            _execute_requests(
                requests,
                partial(_fetch_offset, api),
                schemas.OFFSET_RESPONSES,
                api.connections,
            )
        )
        runs = staged(_runs_with_more_pages(runs, rounds[-1], api.page_size))
    return reduce(DataFrame.union, rounds)


def _runs_with_more_pages(
    runs: DataFrame, responses: DataFrame, page_size: int
) -> DataFrame:
    """Advance the runs that fetched every page of a round, and return those with pages remaining."""
    offset_with_total = F.when(F.col("total_results").isNotNull(), F.col("page_offset"))
    progress = (
        DOI_ONLY_SCHEMA(responses, DOI_ONLY)
        .groupBy("run_id")
        .agg(
            (F.max("page_offset") + page_size).alias("reached"),
            F.max_by("total_results", offset_with_total).alias("stated"),
            F.count_if(is_valid_page()).alias("n_pages"),
        )
    )
    gapless_runs = runs.join(progress, "run_id").where(
        F.col("next") + F.col("n_pages") * page_size == F.col("reached")
    )
    updated_runs = gapless_runs.withColumns(
        {"next": F.col("reached"), "total": F.coalesce("stated", "total")}
    )
    return updated_runs.where(F.col("next") < F.col("total")).select(*runs.columns)
