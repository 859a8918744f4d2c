"""Tests for API harvesting, using fake transports instead of network calls."""

import io
import re
from collections import Counter
from datetime import date, datetime
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from papertone import schemas
from papertone.jobs.daily_feed import DailyFeed, make_daily_fetcher
from papertone.jobs.harvest import harvest_days
from papertone.jobs.loads import LoadReport, load_backfill
from papertone.sources import api
from papertone.sources.pages import unwrap_api_pages
from papertone.sources.store import read_store
from papertone.storage.tables import VersionedTable
from tests.helpers import Stop, page, rows, fail_on_call, values


def make_cursor_transport(pages, failures=0):
    """Return a fake transport that fails each request `failures` times before serving the page."""
    attempt_counts = Counter()

    def transport(params):
        attempt_counts[str(params)] += 1
        if attempt_counts[str(params)] <= failures:
            return [(None, None), (503, "busy"), (200, '{"message": {"ite')][
                attempt_counts[str(params)] % 3
            ]
        return (
            (200, pages[params["cursor"]]) if params["cursor"] in pages else (404, "")
        )

    return transport


def make_single_day_slice(spark):
    return api.day_slices(spark, "2024-07-01", "2024-07-01")


PAGES_BY_CURSOR = {
    "*": page(["a", "b"], "c1"),
    "c1": page(["c"], "c2"),
    "c2": page([], "c3"),
    "c3": page(["too far"]),
}


def test_cursor_pagination_retries_records_failures_and_stops_at_empty_page(spark):
    responses_df = api.harvest_by_cursor(
        make_single_day_slice(spark),
        api.WorksApi(
            make_cursor_transport(PAGES_BY_CURSOR, failures=3), backoff_seconds=0
        ),
    )
    assert (
        rows(responses_df.orderBy("response_id"), "page_cursor")
        == [("*",)] * 4 + [("c1",)] * 4 + [("c2",)] * 4
    )
    assert values(unwrap_api_pages(responses_df), "doi") == ["a", "b", "c"]


def test_cursor_cycle_fetches_each_page_once(spark):
    transport = make_cursor_transport({"*": page(["a"], "c1"), "c1": page(["b"], "*")})
    assert (
        api.harvest_by_cursor(
            make_single_day_slice(spark), api.WorksApi(transport)
        ).count()
        == 2
    )


def test_exhausted_retries_fail_job_unless_keep_going_is_set(spark):
    transport = make_cursor_transport({"*": page(["a"], "lost")})
    with pytest.raises(Exception, match="failed 2 times, last with status 404"):
        api.harvest_by_cursor(
            make_single_day_slice(spark),
            api.WorksApi(transport, attempts=2, backoff_seconds=0),
        )
    lenient_client = api.WorksApi(
        transport, attempts=2, backoff_seconds=0, keep_going=True
    )
    assert values(
        api.harvest_by_cursor(make_single_day_slice(spark), lenient_client),
        "http_status",
    ) == [200, 404, 404]


def test_offset_pagination_uses_latest_total(spark):
    totals = {
        "steady": [45] * 3,
        "even": [40] * 2,
        "none": [0],
        "unstated": [None],
        "growing": [21, 45, 61, 61],
    }
    pages = {
        (name, 20 * n): page([name], total=total)
        for name in totals
        for n, total in enumerate(totals[name])
    }

    def transport(params):
        return 200, pages[params["filter"].rpartition(",")[2], params["offset"]]

    responses_df = api.harvest_by_offset(
        api.day_slices(spark, "2024-07-01", "2024-07-01", totals),
        api.WorksApi(transport),
    )
    records_df = unwrap_api_pages(responses_df).join(responses_df, "response_id")
    assert sorted(rows(records_df, "doi", "page_offset")) == sorted(pages)


def test_single_day_pages_are_distributed_across_one_task_per_connection(spark):
    def transport(_):
        return (
            200,
            f'{{"task": {TaskContext.get().partitionId()}, "message": {{"total-results": 400}}}}',
        )

    responses_df = api.harvest_by_offset(
        make_single_day_slice(spark), api.WorksApi(transport, connections=3)
    )
    assert (responses_df.count(), len(set(values(responses_df, "body")))) == (20, 3)


def test_restarted_harvest_fetches_only_missing_days(spark, folder):
    template = page(["DAY"])

    def run_harvest(*available_days):
        def transport(params):
            (day,) = re.fullmatch(
                r"from-update-date:(.+),until-update-date:\1", params["filter"]
            ).groups()
            return (
                (200, template.replace("DAY", day))
                if int(day[-2:]) in available_days
                else (500, "")
            )

        client = api.WorksApi(transport, attempts=1)
        return harvest_days(
            spark,
            client,
            "cursor",
            "2024-07-01",
            "2024-07-03",
            folder("in"),
            (),
            "july",
            2,
        )

    with pytest.raises(Exception, match="2024-07-03"):
        run_harvest(1, 2)
    assert run_harvest(3) == 1
    responses_df = spark.read.schema(schemas.CURSOR_RESPONSES).parquet(folder("in"))
    assert load_backfill(
        responses_df, "2024-07-01", None, folder("store"), folder("held")
    ) == LoadReport(3, 0, 0)


@pytest.fixture
def daily_feed(spark, folder):
    """Provide a feed with one work per day, using the date as its DOI. The second page of 3 July always fails."""
    template = page(["DAY"], total=12345)

    def transport(params):
        day = params["filter"][-10:]
        body = template.replace("DAY", day).replace(
            "12345", "21" if day == "2024-07-03" else "1"
        )
        return (500, "") if params["offset"] else (200, body)

    client = api.WorksApi(transport, attempts=1, keep_going=True)
    return DailyFeed(
        spark,
        client,
        make_daily_fetcher(spark),
        folder("store"),
        folder("state"),
        folder("held"),
    )


def test_daily_load_catches_up_from_last_complete_day_and_is_rerunnable(
    spark, daily_feed
):
    reports = [daily_feed.load(datetime(2024, 7, day, 12)) for day in (1, 1, 3, 1)]
    assert reports == [[LoadReport(1, 0, 0)], [], [LoadReport(3, 1, 1)], []]
    assert daily_feed.last_complete_day() == date(2024, 7, 2)
    stored_rows = sorted(
        rows(read_store(spark, daily_feed.store), "doi", "update_date")
    )
    assert stored_rows == [
        (f"2024-07-0{day}", date(2024, 7, day)) for day in (1, 1, 2, 3)
    ]


def test_daily_load_recovers_from_crash_before_journal_commit(spark, daily_feed):
    with fail_on_call(VersionedTable, "publish", 2), pytest.raises(Stop):
        daily_feed.load(datetime(2024, 7, 1, 12))
    assert [
        report.records_added for report in daily_feed.load(datetime(2024, 7, 1, 13))
    ] == [0, 0]
    assert (
        read_store(spark, daily_feed.store).count(),
        daily_feed.last_complete_day(),
    ) == (1, date(2024, 7, 1))


def test_http_transport_handles_success_http_errors_and_timeouts(monkeypatch):
    requested_urls = []

    def fake_urlopen(request, timeout):
        requested_urls.append(request.full_url)
        if len(requested_urls) == 1:
            response = io.BytesIO("é".encode())
            response.status = 200
            return response
        raise (
            HTTPError(request.full_url, 429, "", {}, io.BytesIO(b"slow down"))
            if len(requested_urls) == 2
            else TimeoutError()
        )

    monkeypatch.setattr(api, "urlopen", fake_urlopen)
    transport = api.HttpTransport("https://works.invalid/works")
    assert [transport({"cursor": "a+b/="}) for _ in range(3)] == [
        (200, "é"),
        (429, "slow down"),
        (None, None),
    ]
    assert requested_urls[0] == "https://works.invalid/works?cursor=a%2Bb%2F%3D"
