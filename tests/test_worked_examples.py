"""Test reports on six synthetic works against results calculated by hand from the report definitions."""

import json
from concurrent.futures import ThreadPoolExecutor
from math import log, sqrt

import pytest

from papertone.plans import graphs, learned, records, sentiment, store, words
from tests.helpers import WEIGHTS, parse_date, make_response, rows, work
from tests.odd_tables import write_data_folder

# The sentiment scores are 2, 4, -2, 0, 3 and 0. The second record supersedes the first.
WORKS = [
    work("10.1/a", "good climate", "2022-01-01", None, "Old", "Ann", "dump"),
    work(
        "10.1/a",
        "Good, good climate",
        "2022-01-01",
        "2023-07-01",
        "<i>New</I> &amp;",
        "Ann,  Bo, Ann",
        "july",
    ),
    work("10.2/b", "the bad climate", "2022-01-02", "2022-01-02", "B", "Bo", "january"),
    work(None, "climate of the sea", "2022-01-02", "2023-07-01", None, None, "july"),
    work("10.1/A ", "great sea", "2023-07-03", "2023-07-01", "C", "Cy", "july"),
    work("10.3/d", None, "2023-02-30", None, "D", "", "dump"),
]
JAN_1 = parse_date("2022-01-01")
JAN_2 = parse_date("2022-01-02")
JULY_1 = parse_date("2023-07-01")

TABLES = {
    "stored_works": WORKS,
    "lexicon": list(WEIGHTS.items()),
    "stop_words": [("the",), ("of",)],
    "sentiment_labels": [
        *[("10.1/a", 1)] * 2,
        ("10.1/a", -1),
        ("10.2/b", -1),
        ("10.3/d", 1),
        ("10.1/A ", None),
    ],
    "landed_records": [
        (
            1,
            "dump",
            None,
            "10.1/a",
            ["T"],
            [{"given": "Ann", "family": ""}],
            "text",
            {"date_parts": [[2022, 1]]},
        ),
        (
            2,
            "dump",
            None,
            "",
            [],
            None,
            "",
            {"date_time": "2022", "date_parts": [[2022, 1, 1]]},
        ),
        (3, "daily", JULY_1, "10.9/new", ["", "T"], [], None, None),
    ],
    "dump_files": [
        (
            "1.json",
            json.dumps(
                {"items": [{"DOI": "x", "type": None}, {"type": {"DOI": "nested"}}]}
            ),
        )
    ],
    "offset_pages": [
        make_response(1, 1, 0, json.dumps({"message": {"items": [{"title": None}]}}))
    ]
    * 2,
}

# With weighted edges good-climate (2), bad-climate (1) and great-sea (1), "great" and "sea" each keep a PageRank
# of 0.2. The other three words share 0.6. The score c of "climate" starts at 0.2 and becomes
# 0.03 + 0.85 * (0.6 - c) on each iteration.
CLIMATE_SCORE_BY_ITERATION = [
    0.54 / 1.85 + (0.2 - 0.54 / 1.85) * (-0.85) ** n for n in range(11)
]


def expected_propagated_scores(good_score, bad_score, great_score):
    climate_score = sea_score = 0
    for _ in range(5):
        climate_sea_mean = (climate_score + sea_score) / 2
        climate_score = (
            2 * (good_score + climate_score) / 2
            + (bad_score + climate_score) / 2
            + climate_sea_mean
        ) / 4
        sea_score = (climate_sea_mean + (great_score + sea_score) / 2) / 2
    return climate_score, sea_score


CASES = {
    sentiment.extreme_works: (
        {},
        [
            (JAN_1, "negative", 1, "10.2/b", "B", -2),
            (JAN_1, "positive", 1, "10.1/a", "<i>New</I> &amp;", 4),
        ],
    ),
    sentiment.sentiment_series_latest: ({"keyword": "old good"}, []),
    sentiment.sentiment_drivers: (
        {},
        [(2022, "bad", 1, 1, -0.5), (2022, "good", 3, 2, 1.5)],
    ),
    sentiment.words_by_sentiment: (
        {"k": 1, "min_works": 2},
        [("highest", 1, "sea", 2, 1.5), ("lowest", 1, "climate", 4, 1.0)],
    ),
    sentiment.registrant_sentiment: (
        {},
        [
            (JAN_1, "10.1", 2, 0.5, 3.0),
            (JAN_1, "10.2", 1, 0.25, -2.0),
            (JAN_1, "unknown", 1, 0.25, 0.0),
        ],
    ),
    sentiment.author_sentiment: ({}, [("Ann", 1, 4.0), ("Bo", 2, 1.0)]),
    sentiment.sentiment_by_grain: (
        {"keyword": "climate"},
        [
            ("day", JAN_1, 2, 0, 0, 3.0),
            ("day", JAN_2, 0, 1, 1, -1.0),
            ("month", JAN_1, 2, 1, 1, 1.0),
            ("year", JAN_1, 2, 1, 1, 1.0),
        ],
    ),
    sentiment.sentiment_moving_mean: (
        {"keyword": "climate", "start": "2022-01-01", "end": "2022-01-04", "days": 2},
        [
            (JAN_1, 2, 3.0, 2, 3.0),
            (JAN_2, 2, -1.0, 4, 1.0),
            (parse_date("2022-01-03"), 0, None, 2, -1.0),
            (parse_date("2022-01-04"), 0, None, 0, None),
        ],
    ),
    sentiment.sentiment_restated: (
        {},
        [(JAN_1, 1, 2.0, 2, 3.0, False), (JAN_2, 1, -2.0, 2, -1.0, False)],
    ),
    sentiment.keywords_against_corpus: (
        {"keywords": ["sea"]},
        [("sea", JAN_1, 4, 1, 0.25, 0.0, 4 / 3), ("sea", JULY_1, 1, 1, 1.0, 3.0, None)],
    ),
    words.keyword_word_cloud: (
        {},
        [
            ("bad", 1, 1, 0.02, 2),
            ("good", 3, 3, 0.02 * sqrt(3), 1),
            ("sea", 1, 2, 0.02, 3),
        ],
    ),
    words.word_cloud_by_year: (
        {"k": 1},
        [(2022, "climate", 4, 4 / 9, 0.04, 1), (2023, "great", 1, 0.5, 0.02, 1)],
    ),
    words.phrase_cloud: (
        {"k": 3},
        [
            ("bad climate", 1, 1, 0.02, 2),
            ("good climate", 2, 2, 0.02 * sqrt(2), 1),
            ("good good", 1, 1, 0.02, 3),
        ],
    ),
    words.cloud_word_pairs: (
        {"k": 3},
        [("climate", "good", 4, 2, 2, 1.25), ("climate", "sea", 4, 2, 1, 0.625)],
    ),
    words.stop_word_candidates: (
        {"min_percent": 40},
        [("climate", 4, 4, 0.8), ("good", 2, 3, 0.4), ("sea", 2, 2, 0.4)],
    ),
    graphs.central_words: (
        {},
        [
            ("bad", 1, 1, 0.03 + 0.85 * CLIMATE_SCORE_BY_ITERATION[9] / 3),
            ("climate", 2, 3, CLIMATE_SCORE_BY_ITERATION[10]),
            ("good", 1, 2, 0.03 + 0.85 * CLIMATE_SCORE_BY_ITERATION[9] * 2 / 3),
            ("great", 1, 1, 0.2),
            ("sea", 1, 1, 0.2),
        ],
    ),
    store.ingest_counts: (
        {},
        [
            ("dump", None, 2, 0, 2, 2),
            ("january", JAN_2, 1, 0, 1, 1),
            ("july", JULY_1, 3, 1, 2, 1),
        ],
    ),
    store.preview_works: (
        {},
        [
            ("2022-01-02", 1, *WORKS[2][:5]),
            *(
                ("2023-07-01", rank, *WORKS[index][:5])
                for rank, index in enumerate((3, 4, 1), 1)
            ),
            *(
                ("dump", rank, *WORKS[index][:5])
                for rank, index in enumerate((0, 5), 1)
            ),
        ],
    ),
    store.feed_overlap: (
        {},
        [
            (False, False, False, True, 1, 0, 1),
            (True, False, False, False, 3, 3, 0),
            (True, True, False, False, 1, 2, 1),
        ],
    ),
    store.arrival_lag: (
        {},
        [("2022-01", 1, 1, 0, 0, 0, 0, 1), ("2023-07", 3, 0, 1, 545, 546, 546, 3)],
    ),
    store.leftover_markup: (
        {},
        [("title", "entity", "amp", 1, 1), ("title", "tag", "i", 2, 1)],
    ),
    store.doi_spellings: ({}, [("10.1/a", 2, 3, "10.1/a")]),
    records.field_completeness: (
        {},
        [
            ("daily", "2023-07", 1, 0, 1, 1, 0, 1, 1, 1),
            ("dump", "none", 2, 1, 1, 1, 1, 1, 1, 1),
        ],
    ),
    records.item_key_census: (
        {},
        [
            ("daily", "title", 1, 1, 0, True),
            ("dump", "DOI", 1, 0, 1, True),
            ("dump", "type", 2, 1, 0, False),
        ],
    ),
}

# These reports only include words found in at least five works, so each work is replicated five times with distinct DOIs.
FIVEFOLD_CASES = {
    words.rising_words: (
        {},
        [("great", 0, 5, 6 / 1 * 21 / 6, 1), ("sea", 5, 5, 6 / 6 * 21 / 6, 2)],
    ),
    graphs.lexicon_expansion: (
        {},
        list(
            zip(
                ("climate", "sea"),
                (20, 10),
                expected_propagated_scores(2, 0, 3),
                expected_propagated_scores(0, 2, 0),
            )
        ),
    ),
    learned.learned_lexicon: (
        {},
        [
            ("bad", 0, 5, log(1 * 7 / (6 * 12))),
            ("climate", 5, 5, log(7 / 12)),
            ("good", 5, 0, log(6 * 7 / 12)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future for each query. Queries run concurrently because each uses only one core."""
    replicated_tables = {
        name: [
            (doi and f"{doi}{copy_index}", *rest)
            for doi, *rest in TABLES[name]
            for copy_index in range(5)
        ]
        for name in ("stored_works", "sentiment_labels")
    }

    def run_query(query, data_dir, kwargs):
        return rows(query(spark.newSession(), data_dir, **kwargs))

    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for cases, tables in (
            (CASES, TABLES),
            (FIVEFOLD_CASES, TABLES | replicated_tables),
        ):
            data_dir = write_data_folder(tmp_path_factory.mktemp("worked"), tables)
            futures |= {
                query: pool.submit(run_query, query, data_dir, kwargs)
                for query, (kwargs, _) in cases.items()
            }
        yield futures


@pytest.mark.parametrize(
    "query", CASES | FIVEFOLD_CASES, ids=lambda query: query.__name__
)
def test_report_matches_hand_calculated_result(results, query):
    _, expected = (CASES | FIVEFOLD_CASES)[query]
    assert sorted(results[query].result(), key=str) == [
        pytest.approx(row) for row in expected
    ]
