"""What keeps the jobs fit for large tables: their plans, and the ways they take when nothing can be broadcast."""

import random
import re

import pytest
from pyspark.sql import functions as F

from papertone.operators import components, lookups
from papertone.operators.estimates import estimated_cloud
from papertone.operators.ranking import top_per_group
from papertone.operators.versions import candidate_versions
from papertone.plans import graphs, ingest, records, sentiment, store, streams, words
from papertone.session import settings
from papertone.sources.data_folder import read_table
from papertone.storage import files, sizes
from tests.helpers import (
    assert_same_table,
    collect_multiset,
    make_df,
    physical_plan,
    rows,
    run_sql,
)
from tests.odd_tables import EdgeCaseTableGenerator, write_data_folder
from tests.test_expected_results import EXPECTED_SQL


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(seed=3).tables()
    )


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "MAX_INLINE_ROWS", 0)
    monkeypatch.setattr(lookups, "HOT_SHARE", 0.03)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize(
    "query",
    [
        sentiment.keyword_sentiment_chart,
        sentiment.score_works,
        sentiment.answer_requests,
        sentiment.sentiment_series_latest,
        sentiment.extreme_works,
        words.word_counts_refresh,
        words.word_cloud,
        words.phrase_cloud,
        graphs.central_words,
        graphs.lexicon_expansion,
        graphs.coauthor_groups,
        ingest.backfill_ingest,
        streams.stream_sentiment_series,
        streams.stream_sentiment_latest,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_the_same_when_no_lookup_is_small(
    spark, data_dir, nothing_is_small, query
):
    assert_same_table(query(spark, data_dir), run_sql(data_dir, EXPECTED_SQL[query]))


@pytest.mark.parametrize(
    "query",
    [
        graphs.central_words,
        graphs.lexicon_expansion,
        graphs.coauthor_groups,
        store.store_compact,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_the_same_when_executors_lose_all_they_hold_between_steps(
    spark, data_dir, monkeypatch, query
):
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    make_folder = files.make_temporary_folder

    def lose_everything():
        environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
        for cached_id in list(spark._jsc.getPersistentRDDs().keySet()):
            environment.blockManager().master().removeRdd(cached_id, True)

    monkeypatch.setattr(
        files,
        "make_temporary_folder",
        lambda *where: (lose_everything(), make_folder(*where)),
    )
    result = query(spark, data_dir)
    lose_everything()
    assert_same_table(result, run_sql(data_dir, EXPECTED_SQL[query]))


def test_the_rows_of_a_hot_key_are_not_gathered_in_one_task(spark, nothing_is_small):
    facts = spark.range(3000, numPartitions=6).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("id")
    )
    joined = lookups.SkewedRows(facts, "id").join(
        spark.range(2000).withColumn("found", F.lit(True)), "left"
    )
    tasks = collect_multiset(
        joined.withColumn("task", F.spark_partition_id()).where("id = 0"), "task"
    )
    assert (joined.count(), joined.where("found").count(), len(tasks)) == (
        3000,
        2333,
        6,
    )


def test_the_estimated_cloud_takes_a_stop_list_of_any_length(
    spark, data_dir, nothing_is_small
):
    works, stop_words = (
        read_table(spark, data_dir, name) for name in ("stored_works", "stop_words")
    )
    assert rows(estimated_cloud(works, stop_words, k=2)) == rows(
        words.word_cloud(spark, data_dir, k=2)
    )


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_only_the_versions_of_matching_works_reach_the_shuffle(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", max_bytes)
    works = spark.range(20_000).selectExpr("string(id % 10000) AS doi", "id")
    narrowed = candidate_versions(works, works.where("id < 100"))
    assert narrowed.where("id % 10000 < 100").count() == 200 and narrowed.count() < 400
    assert "SortMergeJoin" not in physical_plan(narrowed)


def test_groups_are_also_cut_in_lanes_when_k_is_large(spark):
    numbers = spark.range(5000).withColumn("group", F.col("id") % 2)
    first = top_per_group(numbers, ["group"], ["id"], 1500)
    assert sorted(rows(first, "id", "position")) == [
        (n, n // 2 + 1) for n in range(3000)
    ]


def test_components_of_long_paths_and_hubs_that_no_task_sees_whole(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_SLICE", 100)
    groups = [
        [f"path {n:04}" for n in range(600)],
        [f"star {n}" for n in range(400)],
        ["alone"],
    ]
    groups += [[f"pair {n} a", f"pair {n} b"] for n in range(50)]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((node, group[-1]) for group in groups[1:] for node in group),
    ]
    random.Random(4).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        found = components.connected_components(
            make_df(spark, "a string, b string", edges).repartition(8)
        )
    members = found.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(nodes for (nodes,) in rows(members, "nodes")) == sorted(
        map(sorted, groups)
    )


@pytest.fixture
def plan_of(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda query: physical_plan(query(spark, data_dir))


def test_the_chart_reads_two_columns_pushes_its_dates_down_and_splits_each_text_once(
    plan_of,
):
    plan = plan_of(sentiment.sentiment_series)
    assert "ReadSchema: struct<abstract:string,creation_date:string>" in plan
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(creation_date,2021-07-01\)", plan
    )
    assert (
        plan.count("regexp_extract_all"),
        plan.count("Exchange hashpartitioning"),
    ) == (1, 1)


def test_the_cloud_reads_one_column_and_never_sorts_the_vocabulary(plan_of):
    plan = plan_of(words.word_cloud)
    assert (
        "ReadSchema: struct<abstract:string>" in plan
        and "TakeOrderedAndProject" in plan
    )
    assert (
        plan.count("regexp_extract_all"),
        plan.count("Exchange hashpartitioning"),
    ) == (1, 1)


def test_scoring_every_work_needs_no_join_no_grouping_and_no_python(plan_of):
    plan = plan_of(sentiment.score_works)
    assert (
        not re.search("Join|hashpartitioning|Python", plan)
        and plan.count("regexp_extract_all") == 1
    )


def test_hot_groups_shrink_before_they_are_shuffled(plan_of):
    assert "partial_min" in plan_of(store.latest_works)
    assert re.search("WindowGroupLimit .*Partial", plan_of(store.preview_works))


def test_update_days_reach_the_scan(plan_of):
    assert "GreaterThanOrEqual(update_date,2024-07-01)" in plan_of(
        records.filter_updated
    )
