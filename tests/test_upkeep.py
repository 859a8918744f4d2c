"""Test the maintenance jobs for the store and its derived tables."""

from pathlib import Path

import pytest

from papertone import schemas
from papertone.jobs import compaction
from papertone.jobs.current_table import (
    build_current_table,
    get_current_table,
    merge_backfill_records,
)
from papertone.jobs.word_counts import WordCountTable
from papertone.jobs.word_tables import (
    build_daily_sentiment_table,
    build_word_index,
    look_up_series,
    search_index,
)
from papertone.operators.series import sentiment_series
from papertone.operators.versions import version_history
from papertone.plans.sentiment import precomputed_sentiment_series
from papertone.plans.words import indexed_phrase_search
from papertone.sources.csv_files import append_csv
from papertone.sources.store import append_parquet, read_store
from papertone.storage import files
from papertone.storage.quarantine import Quarantine
from papertone.storage.tables import VersionedTable
from tests.helpers import (
    Stop,
    collect_multiset,
    parse_date,
    make_df,
    lexicon,
    physical_plan,
    rows,
    stop_words,
    store,
    values,
    work,
)


def test_store_retains_duplicates_and_supports_latest_only_reads(spark, folder):
    versions = [
        work("a", "undated"),
        work("a", "b", updated="2024-01-01"),
        work("a", None, updated="2024-01-01"),
    ]
    for _ in range(2):
        append_parquet(
            store(spark, *versions, work("A", "other"), work("", "blank")),
            folder("store"),
        )
    assert read_store(spark, folder("store")).count() == 10
    latest_df = read_store(spark, folder("store"), latest_only=True)
    assert collect_multiset(latest_df, "doi", "abstract") == {
        ("a", None): 1,
        ("A", "other"): 1,
        ("", "blank"): 2,
    }


def test_reverting_to_earlier_content_creates_new_version(spark):
    deliveries = [
        (None, "x"),
        ("2024-01-01", "x"),
        ("2024-01-02", None),
        ("2024-01-02", "z"),
        ("2024-01-03", "x"),
    ]
    history_df = version_history(
        store(
            spark, *(work("a", text, updated=updated) for updated, text in deliveries)
        )
    )
    assert rows(
        history_df,
        "version_no",
        "valid_from",
        "valid_to",
        "n_deliveries",
        "changed",
        "abstract",
    ) == [
        (1, None, parse_date("2024-01-02"), 2, "", "x"),
        (2, parse_date("2024-01-02"), parse_date("2024-01-03"), 1, "abstract", None),
        (3, parse_date("2024-01-03"), None, 1, "abstract", "x"),
    ]


def test_merge_is_atomic_and_idempotent(spark, folder, monkeypatch):
    build_current_table(
        store(spark, *(work(doi, "stored", updated="2024-01-02") for doi in "abc")),
        folder("t"),
    )
    changes = [
        ("a", "2024-01-01"),
        ("b", "2024-01-02"),
        ("b", "2024-01-02"),
        ("d", None),
        (None, None),
        ("", None),
    ]
    backfill_rows = [
        (n, "backfill", parse_date(updated), doi, None, None, f"change {n}")
        for n, (doi, updated) in enumerate(changes)
    ]
    backfill_df = make_df(spark, schemas.TABLES["landed_records"], backfill_rows)
    table = get_current_table(spark, folder("t"))

    def fail_commit(*_):
        raise Stop

    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(files, "touch", fail_commit)
        merge_backfill_records(backfill_df, folder("t"), folder("held"), "merge")
    assert values(table.read(), "abstract") == ["stored"] * 3

    expected = {"a": "stored", "b": "change 2", "c": "stored", "d": "change 3"}
    for _ in range(2):
        merge_backfill_records(backfill_df, folder("t"), folder("held"), "merge")
        assert sorted(rows(table.read(), "doi", "abstract")) == list(expected.items())
    assert values(Quarantine(spark, folder("held")).rejects(), "origin") == ["4", "5"]


DATED_WORKS = [
    work(str(created), "good data", created)
    for created in ("2022-01-31", "2022-02-01", "2022-02-30", None)
]


def test_compaction_partitions_by_month_and_preserves_query_results(spark, folder):
    works_df = store(spark, *DATED_WORKS, *DATED_WORKS)
    for _ in range(2):
        compaction.compact_store(works_df, folder("t"))
    compacted_df = read_store(spark, folder("t"))
    months = sorted(
        Path(file).parent.name.partition("=")[2] for file in compacted_df.inputFiles()
    )
    assert (compacted_df.count(), months) == (8, ["2022-01", "2022-02", "unknown"])

    series_args = ("data", "2022-02-01", "2022-03-01", lexicon(spark))
    baseline_df = sentiment_series(works_df, *series_args)
    pruned_df = sentiment_series(compacted_df, *series_args)
    assert "PartitionFilters: [isnotnull(creation_month" in physical_plan(pruned_df)
    assert rows(pruned_df) == rows(baseline_df) == [(parse_date("2022-02-01"), 2, 2.0)]


def test_compaction_is_not_published_on_control_totals_mismatch(
    spark, folder, monkeypatch
):
    compaction.compact_store(store(spark, work()), folder("t"))
    monthly_totals = compaction._monthly_totals
    monkeypatch.setattr(
        compaction,
        "_monthly_totals",
        lambda written_df: monthly_totals(written_df.limit(3)),
    )
    with pytest.raises(compaction.ControlTotalsMismatchError):
        compaction.compact_store(store(spark, *DATED_WORKS), folder("t"))
    assert read_store(spark, folder("t")).count() == 1


def test_word_count_refresh_retracts_superseded_versions_once(spark, folder):
    works_df = store(
        spark,
        work("a", "old the shared"),
        work("a", "middle shared", updated="2024-01-02"),
        work("a", "new new shared", updated="2024-01-03"),
        work(None, "shared", updated="2024-01-03"),
    )
    counts_table = WordCountTable(spark, folder("t"))
    stop_words_df = stop_words(spark, "the")
    with pytest.raises(ValueError):
        counts_table.refresh(works_df, stop_words_df)
    counts_table.build(works_df, stop_words_df, through="2024-01-01")
    assert dict(rows(counts_table.read())) == {"old": 1, "shared": 1}
    counts_table.refresh(works_df, stop_words_df, through="2024-01-02")
    assert dict(rows(counts_table.read())) == {"middle": 1, "shared": 1}
    for _ in range(2):
        counts_table.refresh(works_df, stop_words_df)
        assert dict(rows(counts_table.read())) == {"new": 2, "shared": 2}


def test_word_count_refresh_matches_full_recount_with_late_arriving_rows(spark, folder):
    counts_table = WordCountTable(spark, folder("t"))
    stop_words_df = stop_words(spark)
    path = folder("store")
    late_batches = [
        (
            [work("b", "sea", updated="2024-01-02"), work("c", "dumped sea")],
            {"sea": 3, "dumped": 1},
        ),
        (
            [work("a", "older"), work("b", "bay", updated="2024-01-02")],
            {"sea": 2, "dumped": 1, "bay": 1},
        ),
        (
            [work("c", "sky", updated="2024-01-03"), work(None, "sky")],
            {"sea": 1, "bay": 1, "sky": 2},
        ),
    ]
    append_parquet(store(spark, work("a", "sea", updated="2024-01-02")), path)
    counts_table.build(read_store(spark, path), stop_words_df)
    for late_rows, expected_counts in late_batches:
        append_parquet(store(spark, *late_rows), path)
        counts_table.refresh(read_store(spark, path), stop_words_df)
        assert dict(rows(counts_table.read())) == expected_counts
    counts_table.refresh(read_store(spark, path), stop_words_df)
    assert VersionedTable(spark, folder("t")).current().number == 4

    compaction.compact_folder(spark, path, path)
    counts_table.refresh(read_store(spark, path), stop_words_df)
    append_csv(store(spark, work("a", "sky", updated="2024-01-04")), path)
    counts_table.refresh(read_store(spark, path), stop_words_df)
    assert dict(rows(counts_table.read())) == {"bay": 1, "sky": 3}


@pytest.mark.parametrize("query", [precomputed_sentiment_series, indexed_phrase_search])
def test_repeated_lookup_reuses_table_without_reading_source_data(
    spark, samples, folder, query
):
    first_result = collect_multiset(
        query(spark, f"{samples}/sf0.001", output=folder("t"))
    )
    assert (
        collect_multiset(query(spark, folder("no such data"), output=folder("t")))
        == first_result
    )
    assert first_result and VersionedTable(spark, folder("t")).current().number == 1


def test_word_index_stores_all_positions_prunes_buckets_and_finds_phrases(
    spark, folder
):
    works_df = store(
        spark,
        work("a", "to be or not to be"),
        work("b", "be to"),
        work("c", "to be"),
        work(None, "to be"),
    )
    index = build_word_index(
        works_df.union(store(spark, work("c", "replaced", updated="2024-01-01"))),
        folder("t"),
    )
    assert "PartitionFilters: [isnotnull(bucket" in physical_plan(index.lookup("be"))
    assert sorted(rows(index.lookup("be"), "doi", "positions")) == [
        ("a", [2, 6]),
        ("b", [1]),
    ]
    assert rows(search_index(index, "To-be")) == [("a", 2)]


def test_precomputed_series_matches_direct_computation(spark, folder):
    works_df = store(
        spark,
        *DATED_WORKS,
        work("x", "bad data data", "2022-02-01"),
        work("y", "great", "2022-02-01"),
    )
    table = build_daily_sentiment_table(works_df, lexicon(spark), folder("t"))
    series_args = ("Data", "2022-02-01", "2022-12-31")
    assert collect_multiset(look_up_series(table, *series_args)) == collect_multiset(
        sentiment_series(works_df, *series_args, lexicon(spark))
    )
    with pytest.raises(ValueError):
        look_up_series(table, "bad data", "2022-02-01", "2022-12-31")
