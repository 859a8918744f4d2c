"""End-to-end CLI tests, from raw feed ingestion to chart output."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from papertone import cli, schemas
from papertone.plans.catalog import MODULES, named_queries
from tests.helpers import item, page, make_response, rows, values, write_parquet_file


@pytest.fixture
def papertone(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands @ to the test's temp directory and returns captured stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(command):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_cli


def test_batch_pipeline_builds_chart_and_word_cloud_from_all_feeds(
    spark, papertone, folder
):
    Path(folder("dump")).mkdir()
    Path(folder("dump/1.json")).write_text(
        json.dumps({"items": [item("a", "The excellent data")]})
    )
    write_parquet_file(
        folder("cursors/1.parquet"),
        schemas.CURSOR_RESPONSES,
        [make_response(1, 1, "*", page(["b"]))],
    )
    daily_page = page([item("c", "Poor data")])
    write_parquet_file(
        folder("offsets/1.parquet"),
        schemas.OFFSET_RESPONSES,
        [make_response(1, 1, 0, daily_page)],
    )

    for command in (
        "load-dump @dump @outputs",
        "append-dump @dump @mixed",
        "load-backfill @cursors @mixed",
        "resume-backfill @cursors @resumed",
        "load-daily @offsets @mixed",
    ):
        assert "records_added=1" in papertone(f"{command} --quarantine @held")
    papertone("import-folder @mixed @imported --quarantine @held")
    papertone("compact @imported @store")
    papertone("chart @store Data 2022-01-01 2022-12-31 --save @chart")
    papertone("cloud @store --size 2 --latest-only --save @cloud")

    assert rows(spark.read.parquet(folder("chart")), "n_works", "sentiment") == [
        (3, 1.0)
    ]
    assert rows(spark.read.parquet(folder("cloud")), "word", "frequency") == [
        ("data", 3),
        ("excellent", 1),
    ]
    write_parquet_file(
        folder("requests"),
        schemas.REQUESTS,
        [(1, datetime(2024, 9, 1), 1), (2, datetime(2024, 9, 1), 7)],
    )
    assert papertone("answer @store @requests @answers --quarantine @held").startswith(
        "4 answer lines written, 1 "
    )


def test_streaming_pipeline_builds_results_from_api_responses(
    spark, papertone, folder, monkeypatch
):
    body = page(["a", "b"], total=2)
    monkeypatch.setattr(cli, "HttpTransport", lambda url: lambda params: (200, body))
    assert (
        papertone("harvest offset https://works.invalid @landing")
        == "1 responses landed\n"
    )
    papertone(
        "follow-landing @landing @store --quarantine @held --checkpoint @c1 --once"
    )
    assert "records_added=2" in papertone(
        "daily https://works.invalid @store --quarantine @held"
    )
    papertone(
        "follow-chart @store data 2022-01-01 2022-01-01 @series --checkpoint @c2 --once"
    )
    papertone("follow-cloud @store @cloud --checkpoint @c3 --once")
    assert "|2022-01-01|4|2.0|positive|" in papertone("show @series").replace(" ", "")
    assert "|good|4|" in papertone("show @cloud").replace(" ", "")
    write_parquet_file(
        folder("requests/1.parquet"), schemas.REQUESTS, [(1, datetime(2024, 9, 1), 1)]
    )
    papertone(
        "serve @store @requests @replies --quarantine @held --checkpoint @c4 --once"
    )
    assert sorted(rows(spark.read.parquet(folder("replies")), "label", "value")) == [
        ("data", 4),
        ("good", 4),
    ]


def test_named_query_accepts_cli_arguments(spark, papertone, samples, folder):
    papertone(
        f"run keywords_against_corpus {samples}/sf0.001 --set keywords=soil,water --save @shares"
    )
    papertone(f"run word_cloud {samples}/sf0.001 --set k=3 --save @cloud")
    assert set(values(spark.read.parquet(folder("shares")), "keyword")) == {
        "soil",
        "water",
    }
    assert spark.read.parquet(folder("cloud")).count() == 3


@pytest.mark.parametrize(
    "arguments",
    [
        "no_such_query {}",
        "word_cloud {}/absent",
        "word_cloud {} --set colour=red",
        "sort_series {} --set end=2020",
    ],
)
def test_invalid_arguments_exit_with_status_2(papertone, samples, arguments):
    with pytest.raises(SystemExit, match="2"):
        papertone("run " + arguments.format(f"{samples}/sf0.001"))


def test_every_query_is_listed_and_documented_in_readme(papertone):
    query_names = [line.split()[0] for line in papertone("list").splitlines()]
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert query_names == list(named_queries()) and len(query_names) > len(MODULES)
    assert [name for name in query_names if f"`{name}`" not in readme] == []
