"""Tests that approximate queries match the exact results within their stated error bounds."""

import math
import statistics

import pytest

from papertone.operators.estimates import estimated_cloud
from papertone.plans import estimates, estimates_sql, words_sql
from papertone.session import settings
from papertone.sources.store import append_parquet, sample_store
from tests.helpers import collect_multiset, rows, sql_rows, stop_words, store, work
from tests.odd_tables import EdgeCaseTableGenerator, write_data_folder


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, samples, tmp_path_factory):
    if request.param == "sample":
        return f"{samples}/sf0.1"
    tables = EdgeCaseTableGenerator(seed=4).tables() if request.param == "odd" else {}
    return write_data_folder(tmp_path_factory.mktemp(request.param), tables)


def test_approx_word_cloud_is_within_error_bounds(spark, data_dir):
    exact_counts = {
        word: frequency
        for word, frequency, _ in sql_rows(data_dir, words_sql.WORD_WEIGHTS)
    }
    for error in (1e-4, 1e-3):
        cloud = rows(estimates.approx_word_cloud(spark, data_dir, error=error))
        tolerance, approx_counts = math.ceil(error * sum(exact_counts.values())), {
            word: n for word, n, _, _ in cloud
        }
        assert len(cloud) == len(approx_counts) == min(100, len(exact_counts))
        assert all(
            abs(n - exact_counts[word]) <= tolerance
            for word, n in approx_counts.items()
        )
        min_included_count = min(
            (exact_counts[word] for word in approx_counts), default=0
        )
        assert all(
            n <= min_included_count + 2 * tolerance
            for word, n in exact_counts.items()
            if word not in approx_counts
        )
        ranked = sorted(approx_counts.items(), key=lambda entry: (-entry[1], entry[0]))
        assert cloud == [
            (word, n, 0.02 * math.sqrt(n), rank)
            for rank, (word, n) in enumerate(ranked, start=1)
        ]


def test_approx_word_cloud_is_padded_when_few_words_are_frequent(spark):
    uniform_df = store(spark, work(abstract=" ".join(f"w{n}" for n in range(5000))))
    cloud_df = estimated_cloud(
        uniform_df.union(store(spark, work(abstract="zz " * 500))),
        stop_words(spark, "w0"),
        error=0.01,
    )
    padding_words = sorted(f"w{n}" for n in range(1, 5000))[:99]
    assert rows(cloud_df, "word") == [(word,) for word in ("zz", *padding_words)]


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    approx_rows = sorted(rows(estimates.approx_distinct_counts(spark, data_dir)))
    exact_rows = sorted(sql_rows(data_dir, estimates_sql.EXACT_DISTINCT_COUNTS))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        for approx_count, exact_count in zip(approx_row[2:], exact_row[2:]):
            assert abs(approx_count - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_approx_score_quantiles_are_within_error_bounds(spark, data_dir):
    scores_by_month = dict(sql_rows(data_dir, estimates_sql.SCORES_BY_MONTH))
    actual = sorted(rows(estimates.approx_score_quantiles(spark, data_dir)))
    assert [row[:3] for row in actual] == [
        (m, p, len(scores_by_month[m]))
        for m in sorted(scores_by_month)
        for p in (5, 25, 50, 75, 95)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for month, percentile, n_works, score in actual:
        assert score in scores_by_month[month]
        assert (
            100 * sum(other < score for other in scores_by_month[month])
            <= (percentile + 1) * n_works
        )
        assert (
            100 * sum(other <= score for other in scores_by_month[month])
            >= (percentile - 1) * n_works
        )


def test_sampled_sentiment_series_is_within_error_bounds(spark, data_dir):
    scores_by_year = dict(sql_rows(data_dir, estimates_sql.MATCHING_SCORES_BY_YEAR))
    actual = sorted(rows(estimates.sampled_sentiment_series(spark, data_dir)))
    assert [year for year, _, _ in actual] == [2021, 2022, 2023, 2024]
    for year, n_sampled, sentiment in actual:
        scores = scores_by_year.get(year, [])
        assert abs(n_sampled - len(scores) / 10) <= 2 + 1.5 * math.sqrt(len(scores))
        assert (sentiment is None) == (n_sampled == 0)
        if n_sampled >= 30:
            assert abs(sentiment - statistics.mean(scores)) <= 6 * statistics.pstdev(
                scores
            ) / math.sqrt(n_sampled)


def test_sampling_is_independent_of_input_partitioning(spark, samples):
    def collect_sample(max_partition_bytes):
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            return collect_multiset(
                sample_store(spark, f"{samples}/sf0.1/stored_works.parquet", 0.1),
                "doi",
                "source_file",
            )

    assert collect_sample("128MB") == collect_sample("500KB")


def test_duplicate_rows_are_sampled_independently(spark, folder):
    append_parquet(store(spark, *[work()] * 10_000), folder("store"))
    assert 850 <= sample_store(spark, folder("store"), 0.1).count() <= 1150


def test_approx_known_dois_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    expected = sql_rows(data_dir, estimates_sql.LANDED_DOIS_IN_STORE)
    stored_dois = {doi for doi, _, is_stored in expected if is_stored}
    actual = rows(estimates.approx_known_dois(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert all(maybe_stored for doi, _, maybe_stored in actual if doi in stored_dois)
    false_positive_flags = [
        maybe_stored for doi, _, maybe_stored in actual if doi not in stored_dois
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 2
