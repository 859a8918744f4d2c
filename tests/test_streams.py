"""Test that streams recover from failures at critical points and still match the batch result."""

import os
from contextlib import nullcontext
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from papertone import schemas
from papertone.jobs.compaction import compact_folder
from papertone.plans import ingest_sql, sentiment_sql, streams_sql, words_sql
from papertone.session import RECOMMENDED_SETTINGS, settings
from papertone.sources.csv_files import append_csv
from papertone.sources.data_folder import read_table
from papertone.sources.dumps import write_parquet_per_source
from papertone.sources.mixed_folder import normalize_work_columns
from papertone.sources.store import append_parquet, read_store_with_origin
from papertone.storage import files
from papertone.storage.quarantine import Quarantine
from papertone.streaming import batches, charts, ingest, latest, replay, service
from papertone.streaming.batches import (
    read_folder_stream,
    start_stream,
    deduplicate_within_partitions,
)
from papertone.streaming.replay import Replay
from papertone.streaming.shared_folder import read_store_stream, stream_csv_rejects
from tests.helpers import (
    assert_same_table,
    lexicon,
    rows,
    run_sql,
    fail_on_call,
    stop_words,
    store,
    work,
    write_parquet_file,
)
from tests.odd_tables import EdgeCaseTableGenerator, write_data_folder

CHART = ("climate", "2021-07-01", "2023-12-31")


def run_to_completion(start, *args):
    start(*args, every=None).awaitTermination()


@pytest.fixture(scope="module")
def tables():
    return EdgeCaseTableGenerator(seed=2).tables()


@pytest.fixture(scope="module")
def data_dir(spark, tables, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture
def run_with_stops(spark, tables, folder):
    """Return a runner that writes the input tables in two halves and streams them with injected failures.

    The stream's start function receives the input streams followed by the checkpoint path. The second micro-batch
    fails before its last write. After the retry, its commit log entry is deleted to simulate a crash just before
    Spark commits it.
    """

    def run(start, table_names, writes_per_batch):
        def write_inputs(half):
            for name in table_names:
                write_parquet_file(
                    f"{folder(name)}/{half}.parquet",
                    schemas.TABLES[name],
                    tables[name][half::2],
                )

        def process_available():
            inputs = (
                read_folder_stream(spark, folder(name), schemas.TABLES[name])
                for name in table_names
            )
            start(
                *inputs, checkpoint=folder("checkpoint"), every=None
            ).awaitTermination()

        write_inputs(0)
        process_available()
        write_inputs(1)
        with fail_on_call(files, "touch", writes_per_batch), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            process_available()
        process_available()
        (commits_dir,) = Path(folder("checkpoint")).rglob("commits")
        for commit_file in (commits_dir / "1", commits_dir / ".1.crc"):
            commit_file.unlink()
        process_available()
        process_available()

    return run


def test_daily_pages_update_store_and_series_exactly_once(
    spark, data_dir, folder, run_with_stops
):
    start = partial(
        ingest.stream_ingest_with_series,
        keyword="climate",
        lexicon=read_table(spark, data_dir, "lexicon"),
        store=folder("store"),
        quarantine=folder("held"),
        output=folder("out"),
    )
    run_with_stops(start, ["offset_pages"], writes_per_batch=3)

    stored_df = normalize_work_columns(
        read_store_with_origin(spark, folder("store")),
        "response_id",
        "item_no",
        "update_date",
    )
    assert_same_table(
        stored_df, run_sql(data_dir, streams_sql.WORKS_OF_ALL_DAILY_PAGES)
    )
    series_df = (
        ingest.monthly_series_table(spark, folder("out")).read().drop("score_sum")
    )
    assert_same_table(series_df, run_sql(data_dir, streams_sql.MONTHLY_SERIES_OF_PAGES))
    rejects_df = Quarantine(spark, folder("held")).rejects().drop("content")
    assert_same_table(
        rejects_df,
        run_sql(data_dir, f"FROM ({ingest_sql.REJECTED_INPUT}) WHERE feed = 'daily'"),
    )


def test_response_counts_match_batch_after_restarts(
    spark, data_dir, folder, run_with_stops
):
    run_with_stops(
        partial(ingest.stream_response_counts, output=folder("out")),
        ["cursor_pages", "offset_pages"],
        1,
    )
    counts_df = ingest.harvest_counts_table(spark, folder("out")).read()
    assert_same_table(counts_df, run_sql(data_dir, streams_sql.HOURLY_RESPONSE_COUNTS))


def test_sentiment_series_matches_batch_after_restarts(
    spark, data_dir, folder, run_with_stops
):
    def start(works_df, **kwargs):
        lexicon_df = read_table(spark, data_dir, "lexicon")
        return charts.stream_sentiment_series(
            works_df, *CHART, lexicon_df, folder("out"), **kwargs
        )

    run_with_stops(start, ["stored_works"], writes_per_batch=1)
    series_table = charts.series_table(spark, folder("out"))
    assert_same_table(
        series_table.read(), run_sql(data_dir, sentiment_sql.LABELLED_SERIES)
    )
    assert series_table.current().number == 2


@pytest.mark.parametrize("recommended", [False, True])
def test_word_cloud_matches_batch_after_restarts(
    spark, data_dir, folder, run_with_stops, recommended
):
    stop_words_df = read_table(spark, data_dir, "stop_words")
    start = partial(
        charts.stream_word_frequencies, stop_words=stop_words_df, output=folder("out")
    )
    with settings(spark, RECOMMENDED_SETTINGS) if recommended else nullcontext():
        run_with_stops(start, ["stored_works"], writes_per_batch=1)
    assert_same_table(
        charts.cloud_table(spark, folder("out")).read(),
        run_sql(data_dir, words_sql.WORD_CLOUD),
    )


def test_open_charts_match_batch_and_reject_new_keywords_on_restart(
    spark, data_dir, folder, run_with_stops
):
    requests_df = read_table(spark, data_dir, "chart_requests")
    lexicon_df = read_table(spark, data_dir, "lexicon")
    start = partial(charts.stream_charts, lexicon=lexicon_df, output=folder("out"))
    run_with_stops(
        partial(start, requests=requests_df), ["stored_works"], writes_per_batch=1
    )
    published_df = (
        charts.open_charts_table(spark, folder("out")).read().drop("score_sum")
    )
    assert_same_table(published_df, run_sql(data_dir, streams_sql.OPEN_CHARTS))

    works_df = read_folder_stream(spark, folder("stored_works"), schemas.STORE)
    with pytest.raises(ValueError, match="has not followed"):
        start(
            works_df,
            requests=requests_df.replace("climate", "newcomer"),
            checkpoint=folder("checkpoint"),
        )


def test_latest_versions_match_batch_after_restarts(
    spark, data_dir, tables, folder, run_with_stops
):
    start = partial(
        latest.stream_latest_versions, path=folder("out"), quarantine=folder("held")
    )
    run_with_stops(start, ["stored_works"], writes_per_batch=2)
    latest_df = latest.read_latest_works(spark, folder("out"))
    assert_same_table(latest_df, run_sql(data_dir, streams_sql.LATEST_WITH_DELIVERIES))
    assert Quarantine(spark, folder("held")).rejects().count() == sum(
        not doi for doi, *_ in tables["stored_works"]
    )


def test_latest_series_matches_batch_after_restarts(
    spark, data_dir, folder, run_with_stops
):
    def start(works_df, **kwargs):
        lexicon_df = read_table(spark, data_dir, "lexicon")
        return latest.stream_latest_series(
            works_df, *CHART, lexicon_df, folder("versions"), folder("out"), **kwargs
        )

    run_with_stops(start, ["stored_works"], writes_per_batch=2)
    series_df = (
        latest.latest_series_table(spark, folder("out")).read().drop("score_sum")
    )
    assert_same_table(
        series_df, run_sql(data_dir, streams_sql.SERIES_OF_LATEST_ABSTRACTS)
    )


def test_each_request_is_answered_exactly_once(spark, data_dir, folder, run_with_stops):
    start = partial(
        service.stream_answers,
        read_works=partial(read_table, spark, data_dir, "stored_works"),
        lexicon=read_table(spark, data_dir, "lexicon"),
        answers=folder("out"),
        quarantine=folder("held"),
    )
    run_with_stops(start, ["chart_requests"], writes_per_batch=2)
    answers_df = service.read_series_answers(spark, folder("out"))
    assert_same_table(answers_df, run_sql(data_dir, streams_sql.SERIES_BY_REQUEST))
    rejected_origins = rows(Quarantine(spark, folder("held")).rejects(), "origin")
    assert len(rejected_origins) == len(set(rejected_origins)) > 0


def test_requests_of_both_types_get_exactly_one_reply(
    spark, data_dir, folder, run_with_stops
):
    start = partial(
        service.stream_replies,
        read_works=partial(read_table, spark, data_dir, "stored_works"),
        lexicon=read_table(spark, data_dir, "lexicon"),
        stop_words=read_table(spark, data_dir, "stop_words"),
        output=folder("out"),
        quarantine=folder("held"),
    )
    run_with_stops(start, ["chart_requests"], writes_per_batch=2)
    replies_df = service.read_replies(spark, folder("out"))
    assert_same_table(replies_df, run_sql(data_dir, streams_sql.REPLIES_WITH_OUTCOMES))
    assert (
        Quarantine(spark, folder("held")).rejects().count()
        == replies_df.where("outcome = 'rejected'").count()
        > 0
    )


def test_mixed_layout_files_added_between_restarts_are_counted_once(spark, folder):
    def process_available():
        works_df = read_store_stream(spark, folder("store"))
        run_to_completion(
            charts.stream_word_frequencies,
            works_df,
            stop_words(spark),
            folder("out"),
            folder("cloud"),
        )
        run_to_completion(
            stream_csv_rejects,
            spark,
            folder("store"),
            folder("held"),
            folder("rejects"),
        )
        return dict(
            rows(charts.cloud_table(spark, folder("out")).read(), "word", "frequency")
        )

    append_parquet(store(spark, work(abstract="appended word")), folder("store"))
    assert process_available() == {"appended": 1, "word": 1}
    append_csv(store(spark, work(abstract='daily,\n"word"')), folder("store"))
    write_parquet_per_source(
        store(spark, work(abstract="dumped word")), folder("store")
    )
    Path(folder("store/short.csv")).write_text("three,fields,word\n")
    assert (
        process_available()
        == process_available()
        == {"appended": 1, "daily": 1, "dumped": 1, "word": 3}
    )
    assert rows(Quarantine(spark, folder("held")).rejects(), "content") == [
        ("three,fields,word",)
    ]

    compact_folder(spark, folder("store"), folder("store"))
    with pytest.raises(ValueError, match="cannot follow"):
        process_available()


def test_deduplicates_within_partitions_and_ingest_uses_one_stateful_operator(
    spark, tables, folder
):
    duplicates_df = spark.range(30_000, numPartitions=2).selectExpr(
        "id % 3 AS response_id"
    )
    assert deduplicate_within_partitions(duplicates_df).count() == 6
    write_parquet_file(
        folder("pages/1.parquet"), schemas.OFFSET_RESPONSES, tables["offset_pages"]
    )
    pages_df = read_folder_stream(spark, folder("pages"), schemas.OFFSET_RESPONSES)
    query = ingest.stream_ingest(
        pages_df, folder("store"), folder("held"), folder("checkpoint"), every=None
    )
    query.awaitTermination()
    assert len(query.lastProgress["stateOperators"]) == 1


def test_batches_and_state_partitions_are_sized_by_bytes(spark, folder, monkeypatch):
    for file_index in range(6):
        write_parquet_file(
            folder(f"data/stored_works.parquet/{file_index}.parquet"),
            schemas.STORE,
            [work()],
        )
    file_bytes = Path(folder("data/stored_works.parquet/0.parquet")).stat().st_size
    monkeypatch.setattr(batches, "MAX_BATCH_BYTES", 3 * file_bytes)
    monkeypatch.setattr(replay, "MAX_BATCH_BYTES", file_bytes)
    monkeypatch.setattr(replay, "BYTES_PER_STATE_PARTITION", file_bytes / 2)
    batch_stats = []

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            (
                batch_df.count(),
                int(batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            )
        )

    live_df = read_folder_stream(
        spark, folder("data/stored_works.parquet"), schemas.STORE
    )
    run_to_completion(start_stream, live_df, record_batch_stats, folder("live"))
    replayer = Replay(spark, folder("landing"))
    replayer.run(
        start_stream,
        replayer.table(folder("data"), "stored_works"),
        record_batch_stats,
        folder("replayed"),
    )
    assert batch_stats == [(3, 8)] * 2 + [(1, 12)] * 6


def test_word_entering_top_k_includes_counts_from_earlier_batches(spark, folder):
    top_words = []
    for text in ("a a a b b", "b b"):
        append_parquet(store(spark, work(abstract=text)), folder("store"))
        works_df = read_folder_stream(spark, folder("store"), schemas.STORE)
        run_to_completion(
            charts.stream_word_frequencies,
            works_df,
            stop_words(spark),
            folder("out"),
            folder("checkpoint"),
            1,
        )
        top_words += rows(
            charts.cloud_table(spark, folder("out")).read(), "word", "frequency"
        )
    assert top_words == [("a", 3), ("b", 4)]


def test_reads_late_arriving_file_with_old_modification_time(spark, folder):
    for name in ("recent", "old"):
        write_parquet_file(
            folder(f"store/{name}.parquet"), schemas.STORE, [work(abstract="word")]
        )
        if name == "old":
            os.utime(folder("store/old.parquet"), (1e9, 1e9))
        works_df = read_folder_stream(spark, folder("store"), schemas.STORE)
        run_to_completion(
            charts.stream_word_frequencies,
            works_df,
            stop_words(spark),
            folder("out"),
            folder("checkpoint"),
        )
    assert rows(charts.cloud_table(spark, folder("out")).read(), "frequency") == [(2,)]


def test_rejects_restart_with_different_arguments_or_checkpoint(spark, folder):
    append_parquet(store(spark, work(abstract="good climate")), folder("store"))

    def run_series_stream(keyword, checkpoint):
        works_df = read_folder_stream(spark, folder("store"), schemas.STORE)
        chart_args = (keyword, *CHART[1:], lexicon(spark))
        run_to_completion(
            charts.stream_sentiment_series,
            works_df,
            *chart_args,
            folder("out"),
            folder(checkpoint),
        )

    run_series_stream("climate", "first")
    with pytest.raises(ValueError, match="other arguments"):
        run_series_stream("energy", "first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_series_stream("climate", "second")


def test_running_stream_retracts_work_when_latest_version_lacks_keyword(spark, folder):
    append_parquet(store(spark), folder("store"))
    works_df = read_folder_stream(spark, folder("store"), schemas.STORE)
    paths = (folder("versions"), folder("out"), folder("checkpoint"))
    query = latest.stream_latest_series(
        works_df, *CHART, lexicon(spark), *paths, every="100 milliseconds"
    )
    versions = [
        ("good climate", "2024-01-02"),
        ("bad climate", "2024-01-01"),
        ("good weather", "2024-01-03"),
    ]
    snapshots = []
    try:
        for text, updated in versions:
            append_parquet(
                store(spark, work("a", text, updated=updated)), folder("store")
            )
            query.processAllAvailable()
            snapshots.append(
                rows(
                    latest.latest_series_table(spark, folder("out")).read(),
                    "n_works",
                    "sentiment",
                )
            )
    finally:
        query.stop()
    assert snapshots == [[(1, 2.0)], [(1, 2.0)], []]


def test_replay_emits_all_rows_across_multiple_batches(spark, data_dir, tables, folder):
    batch_sizes = []
    replayed_df = Replay(spark, folder("landing")).table(data_dir, "stored_works")
    start_stream(
        replayed_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        folder("checkpoint"),
        None,
    ).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, len(tables["stored_works"]))
