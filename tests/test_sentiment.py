"""Tests for keyword matching, sentiment scoring, charts and requests against hand-computed results."""

from datetime import datetime

import pytest

from papertone import schemas
from papertone.functions.text import tokenize_keyword
from papertone.jobs.service import read_answers, serve_requests
from papertone.operators.filters import filter_keyword, search_works
from papertone.operators.requests import answer_lines
from papertone.operators.scoring import score_sentiment
from papertone.operators.series import sentiment_chart, sentiment_series
from papertone.operators.tokens import TITLE_AND_ABSTRACT, tokenize
from papertone.storage.quarantine import Quarantine
from tests.helpers import (
    parse_date,
    make_df,
    lexicon,
    rows,
    stop_words,
    store,
    values,
    work,
)

WORKS = [
    work("w1", "Good data, great data.", "2021-07-01"),
    work("w2", "Bad DATA.", "2021-07-01"),
    work("w3", "Poor data.", "2021-07-02"),
    work("w4", "Data only.", "2021-07-03"),
    work("w5", "Good database.", "2021-07-03"),
    work("w6", "Great data.", "2021-07-04"),
    work("w7", "Good data.", None),
    work("w8", "", "2021-07-02"),
    work("w9", None, "2021-07-02"),
]


def test_score_sums_weights_of_all_occurrences(spark):
    scored_df = score_sentiment(
        tokenize(store(spark, *WORKS, work("x", "good good cutting-edge plain"))),
        lexicon(spark),
    )
    assert [score for (score,) in rows(scored_df, "score")] == [
        5,
        -2,
        -1,
        0,
        2,
        3,
        2,
        0,
        0,
        4,
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_chart_is_labelled_and_sorted_by_date(spark, partitions):
    works = store(spark, *reversed(WORKS)).repartition(partitions)
    assert rows(
        sentiment_chart(works, "data", "2021-07-01", "2021-07-03", lexicon(spark))
    ) == [
        (parse_date("2021-07-01"), 2, 1.5, "positive", 1.5, 1),
        (parse_date("2021-07-02"), 1, -1.0, "negative", -1.0, 2),
        (parse_date("2021-07-03"), 1, 0.0, "positive", 0.01, 3),
    ]


def test_monthly_sentiment_averages_works_not_daily_means(spark):
    series = sentiment_series(
        store(spark, *WORKS),
        "data",
        parse_date("2021-07-01"),
        "2021-07-31",
        lexicon(spark),
        "month",
    )
    assert rows(series) == [(parse_date("2021-07-01"), 5, 1.0)]


@pytest.mark.parametrize(
    "keyword, start, end, grain",
    [
        (None, "2021-07-01", "2021-07-03", "day"),
        ("?!", "2021-07-01", "2021-07-03", "day"),
        ("data", None, "2021-07-03", "day"),
        ("data", "2021-07-04", "2021-07-03", "day"),
        ("data", "2021-07-01", "2021-07-03", "week"),
    ],
)
def test_chart_rejects_invalid_arguments(spark, keyword, start, end, grain):
    with pytest.raises(ValueError):
        sentiment_chart(store(spark), keyword, start, end, lexicon(spark), grain)


def test_keywords_and_texts_are_tokenized_consistently(spark):
    texts = [
        "Climate-Change",
        "don't",
        "café CAFÉ",
        "ΟΔΟΣ",
        "İstanbul",
        "H2O km² ½",
        "気候 𝔞b",
        "a_b\xadc🌍d",
    ]
    tokenized_df = tokenize(store(spark, *(work(abstract=text) for text in texts)))
    assert [words for (words,) in rows(tokenized_df, "words")] == [
        tokenize_keyword(text) for text in texts
    ]


@pytest.mark.parametrize(
    "keyword, found",
    [
        ("climate", ["a", "c", "d"]),
        (" Climate  CHANGE ", ["a"]),
        ("clim.*", []),
        ("change climate", ["d"]),
    ],
)
def test_keyword_matches_whole_words_in_order(spark, keyword, found):
    abstracts_by_doi = {
        "a": "CLIMATE-change",
        "b": "microclimate 𝔞climate",
        "c": "climate changes",
        "d": "change, climate",
    }
    assert (
        values(
            filter_keyword(
                store(spark, *(work(*fields) for fields in abstracts_by_doi.items())),
                keyword,
            ),
            "doi",
        )
        == found
    )


def test_mentions_can_overlap_and_span_title_and_abstract(spark):
    works = store(spark, work(title="Ha", abstract="ha ha, said ha"))
    assert rows(
        search_works(works, "ha ha", "2022-01-01", "2022-01-01", TITLE_AND_ABSTRACT),
        "n_mentions",
    ) == [(2,)]


def test_long_abstract_is_scored_without_truncation(spark):
    works = store(spark, work(abstract="filler " * 100_000 + "great data"))
    assert rows(
        sentiment_series(works, "data", "2022-01-01", "2022-01-01", lexicon(spark)),
        "sentiment",
    ) == [(3.0,)]


@pytest.mark.parametrize("n_others", [0, 20])
def test_answer_lines_are_independent_of_keyword_count(spark, n_others):
    keywords = ["great data", "data", *(f"unheard{n}" for n in range(n_others))]
    request_rows = [
        (n, datetime(2024, 9, 1), 0, keyword, "2021-07-01", "2021-07-01")
        for n, keyword in enumerate(keywords)
    ]
    lines = answer_lines(
        make_df(spark, schemas.REQUESTS, request_rows),
        store(spark, *WORKS),
        lexicon(spark),
        stop_words(spark),
    )
    assert sorted(rows(lines)) == [(0, 1, "2021-07-01", 5.0), (1, 1, "2021-07-01", 1.5)]


def test_service_answers_valid_requests_and_quarantines_invalid_ones(spark, folder):
    request_params = [
        (0, "DATA", "2021-07-02", "2021-07-03"),
        (1, "ignored", "ignored", None),
        (0, " ", "2021-07-01", "2021-07-03"),
        (0, "data", "2021-7-1", "2021-07-03"),
        (0, "data", "2021-07-01", None),
        (0, "data", "2021-07-03", "2021-07-01"),
        (None, "data", "2021-07-01", "2021-07-03"),
    ]
    requests = make_df(
        spark,
        schemas.REQUESTS,
        [(n, datetime(2024, 9, 1), *params) for n, params in enumerate(request_params)],
    )
    service_args = (
        store(spark, *WORKS),
        lexicon(spark),
        stop_words(spark, "only"),
        folder("answers"),
        folder("held"),
    )
    assert serve_requests(requests, *service_args, load="today") == [8, 5]
    assert serve_requests(requests, *service_args, load="today") == [0, 0]

    expected_cloud = [
        ("data", 7),
        ("good", 3),
        ("great", 2),
        ("bad", 1),
        ("database", 1),
        ("poor", 1),
    ]
    assert sorted(rows(read_answers(spark, folder("answers")))) == [
        (0, 1, "2021-07-02", -1.0),
        (0, 2, "2021-07-03", 0.0),
        *((1, line_no, *line) for line_no, line in enumerate(expected_cloud, start=1)),
    ]
    assert sorted(
        rows(Quarantine(spark, folder("held")).rejects(), "origin", "reason")
    ) == [
        ("2", "keyword_without_words"),
        ("3", "bad_start_date"),
        ("4", "bad_end_date"),
        ("5", "reversed_dates"),
        ("6", "unknown_flag"),
    ]
