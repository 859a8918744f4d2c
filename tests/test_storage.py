"""Tests for crash-safe writes in the storage layer."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from papertone.session import run_concurrently, settings
from papertone.storage import files, tables
from papertone.storage.commits import append_idempotent
from papertone.storage.scratch import new_scratch_path, staged
from papertone.storage.tables import KeyedTable, VersionedTable
from tests.helpers import Stop, make_df, rows, fail_on_call, values


def test_append_is_idempotent_only_for_named_loads(spark, folder):
    counts = [
        append_idempotent(spark.range(3), folder("t"), load_name)
        for load_name in ("a", "a", "a-b", None, None)
    ]
    assert counts == [3, 0, 3, 3, 3]
    assert spark.read.parquet(folder("t")).count() == 12


@pytest.mark.parametrize("step, call", [("touch", 1), ("move", 1), ("move", 3)])
def test_interrupted_append_completes_on_restart(spark, folder, step, call):
    df = spark.range(40, numPartitions=4)
    with fail_on_call(files, step, call), pytest.raises(Stop):
        append_idempotent(df, folder("t"), "load")
    append_idempotent(df, folder("t"), "load")
    assert values(spark.read.parquet(folder("t")), "id") == list(range(40))


@pytest.mark.parametrize("name", ["../up", "a*", "a.b", "_hidden"])
def test_append_rejects_unsafe_load_names(spark, folder, name):
    with pytest.raises(ValueError):
        append_idempotent(spark.range(1), folder("t"), name)


def test_failed_publish_preserves_current_version(spark, folder):
    table = VersionedTable(spark, folder("t"), "id bigint")
    assert (rows(table.read()), table.latest_tag()) == ([], None)
    first_version = table.publish(spark.range(2), "first")
    with pytest.raises(Exception, match="made to fail"):
        table.publish(
            spark.range(8).select(
                F.when(F.col("id") < 7, 1).otherwise(F.raise_error("made to fail"))
            )
        )
    assert (values(table.read(), "id"), table.latest_tag()) == ([0, 1], "first")
    table.publish(spark.range(3), "second")
    assert (values(table.read(), "id"), values(table.read(first_version), "id")) == (
        [0, 1, 2],
        [0, 1],
    )


def test_current_version_is_resolved_without_directory_listing(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "N_RECENT", 3)
    table = VersionedTable(spark, folder("t"))

    def commit_empty_version(tag):
        with table.next_version(tag):
            pass

    for number in range(5):
        commit_empty_version(f"old-{number}")
    with fail_on_call(VersionedTable, "_listed", 1):
        commit_empty_version("new")
        assert (table.latest_tag(), table.current().number) == ("new", 6)
    assert [Path(path).name for path in table.expired(keep=4)] == [
        "v0000000001-old-0",
        "v0000000002-old-1",
    ]

    # Truncate the index of recent versions to simulate a crash while it is being written.
    files.write_text(spark, folder(f"t/{tables.RECENT_DIR}"), "v00")
    assert [version.number for version in table.history()] == [6, 5, 4, 3, 2, 1]


def test_upsert_writes_only_changes_until_rewrite_threshold(spark, folder):
    schema = "key string, value int"
    expected = {f"old {n}": 0 for n in range(30)}
    table = KeyedTable(spark, folder("t"), schema, "key", max_change_sets=2)
    table.replace(make_df(spark, schema, expected.items()))
    for step in range(6):
        changes = {"old 0": step if step % 2 else None, f"new {step}": step}
        table.upsert(make_df(spark, schema, changes.items()), f"step-{step}")
        expected |= changes
        assert (sorted(rows(table.read())), table.latest_tag()) == (
            sorted(expected.items()),
            f"step-{step}",
        )
    versioned_table = VersionedTable(spark, folder("t"))
    assert [
        versioned_table.read(version).count() for version in versioned_table.history()
    ] == [2, 35, 2, 4, 2, 2, 30]
    assert [version.number for version in table.layers()] == [6, 7]


@pytest.mark.parametrize("rewrite_share", [0.2, 100])
def test_merge_function_counts_each_upserted_row_once(spark, folder, rewrite_share):
    def sum_by_key(counts):
        return counts.groupBy("key").agg(F.sum("n").alias("n"))

    table = KeyedTable(
        spark, folder("t"), "key string, n bigint", "key", sum_by_key, 2, rewrite_share
    )
    for step in range(7):
        table.upsert(
            make_df(
                spark, table.schema, [("always", 1), (["even", "odd"][step % 2], 1)]
            )
        )
    assert sorted(rows(table.read())) == [("always", 7), ("even", 4), ("odd", 3)]


def test_staged_rows_are_written_to_shared_scratch_dir(spark):
    scratch_dir = Path(new_scratch_path(spark, "any")).parent
    assert all(str(scratch_dir) in file for file in staged(spark.range(3)).inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs://shared/"}), "x"
    ).startswith("hdfs://shared/papertone/x-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")


def test_settings_are_restored_after_error(spark):
    with pytest.raises(Stop), settings(spark, {"spark.sql.shuffle.partitions": 3}):
        raise Stop
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
