"""Tests for each feed's title, author, abstract and date normalization, using hand-written cases."""

import pytest

from papertone import schemas
from papertone.functions.dates import parse_date_range
from papertone.operators import normalize
from papertone.operators.filters import parse_creation_date
from tests.helpers import parse_date, make_df, rows


def apply_operator(spark, operator, input_col, cases, output_col):
    records_df = make_df(spark, schemas.RECORD, [{input_col: case} for case in cases])
    return [value for (value,) in rows(operator(records_df), output_col)]


def test_first_title_preserves_markup(spark):
    cases = [["<i>A</i>", "B"], [], None, [None, "B"]]
    assert apply_operator(spark, normalize.first_title, "title", cases, "title") == [
        "<i>A</i>",
        "",
        "",
        "",
    ]


def test_authors_are_concatenated_without_trimming(spark):
    cases = [
        [{"given": "Ana", "family": "Ruiz"}, {"given": "Bo", "family": "Li"}],
        [{"family": "Solo"}],
        [{"given": "Kim"}, {}],
        [None],
        [],
        None,
    ]
    expected = ["Ana Ruiz, Bo Li", " Solo", "Kim ,  ", " ", "", ""]
    assert (
        apply_operator(spark, normalize.flatten_authors, "author", cases, "authors")
        == expected
    )


# (raw abstract, expected strip_jats output, expected jats_paragraphs output)
ABSTRACT_CASES = [
    ("<jats:p>Good data.</jats:p>", "Good data.", "Good data."),
    (
        "<jats:title>Abstract</jats:title><jats:p>One</jats:p><jats:p>Two</jats:p>",
        "AbstractOneTwo",
        "One\nTwo",
    ),
    ('<jats:p\nid="a">Attr</jats:p>', "Attr", ""),
    ("<jats:p>H<jats:sub>2</jats:sub>O &amp; <i>ice", "H2O &amp; <i>ice", ""),
    ("<jats:p>H<jats:sub>2</jats:sub>O</jats:p>", "H2O", "H<jats:sub>2</jats:sub>O"),
    ("\n plain\xa0\t\x1f", "plain", ""),
    ("<jats:p> a\n b </jats:p>", "a\n b", " a\n b "),
    ("</ja<jats:b>ts:p>joined", "joined", ""),
    ("<JATS:p>upper</JATS:p>", "<JATS:p>upper</JATS:p>", ""),
    ("", "", ""),
    (None, "", ""),
]


def test_jats_tag_stripping_and_paragraph_extraction(spark):
    raw, stripped, paragraphs = map(list, zip(*ABSTRACT_CASES))
    assert (
        apply_operator(spark, normalize.strip_jats, "abstract", raw, "abstract")
        == stripped
    )
    assert (
        apply_operator(spark, normalize.jats_paragraphs, "abstract", raw, "abstract")
        == paragraphs
    )


def test_whitespace_trimming_matches_python_strip(spark):
    cases = [
        f"{chr(code)}a{chr(code) * 2}b{chr(code) * 2}"
        for code in [*range(0x3100), 0xFEFF]
    ]
    assert apply_operator(
        spark, normalize.strip_jats, "abstract", cases, "abstract"
    ) == [case.strip() for case in cases]


def test_long_abstract_is_cleaned_without_truncation(spark):
    text = "word " * 200_000 + " " * 200_000 + "end"
    for operator in (normalize.strip_jats, normalize.jats_paragraphs):
        assert apply_operator(
            spark, operator, "abstract", [f"<jats:p>{text}</jats:p>"], "abstract"
        ) == [text]


# (raw timestamp, expected date for the dump feed, expected date for the daily feed)
TIMESTAMP_CASES = [
    ("2021-07-01T10:00:00Z", "2021-07-01", "2021-07-01"),
    ("2021-07-01T23:30:00-05:00", "2021-07-01", "2021-07-01"),
    ("2021-07-01T00:15:00.123456789+0900", "2021-07-01", "2021-07-01"),
    ("2021-07-01T10:15", "2021-07-01", "2021-07-01"),
    ("2021-07-01", "2021-07-01", "2021-07-01"),
    ("2021-02-30T00:00:00Z", "2021-02-30", ""),
    ("0000-01-01T00:00:00Z", "0000-01-01", ""),
    ("2021-07-01T25:00:00Z", "2021-07-01", ""),
    ("2021-07-01T10:60:00Z", "2021-07-01", ""),
    ("2021-07-01T", "2021-07-01", ""),
    ("2021-07-01\n", "2021-07-01", ""),
    ("on 2021-07-01 ok", "2021-07-01", ""),
    ("٢٠٢١-٠٧-٠١", "", ""),
    ("2021", "", ""),
    (None, "", ""),
]


def test_dates_from_timestamps(spark):
    raw, from_text, from_iso = map(list, zip(*TIMESTAMP_CASES))
    cases = [{"date_time": text} for text in raw]
    assert (
        apply_operator(
            spark, normalize.date_from_text, "created", cases, "creation_date"
        )
        == from_text
    )
    assert (
        apply_operator(
            spark, normalize.date_from_iso, "created", cases, "creation_date"
        )
        == from_iso
    )


def test_dates_from_parts(spark):
    valid = {
        "2021-07-01": [[2021, 7, 1]],
        "2024-02-29": [[2024, 2, 29, 5], [1, 1, 1]],
        "0001-01-01": [[1, 1, 1]],
    }
    invalid = [
        [[2021, 7]],
        [[2021, 2, 30]],
        [[0, 1, 1]],
        [[10000, 1, 1]],
        [[-200, 1, 1]],
        [[None]],
        [None],
        [],
        None,
    ]
    cases = [{"date_parts": parts} for parts in [*valid.values(), *invalid]]
    assert apply_operator(
        spark, normalize.date_from_parts, "created", cases, "creation_date"
    ) == [*valid, *[""] * len(invalid)]


def test_parse_creation_date_accepts_only_valid_iso_dates(spark):
    valid = ["0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = ["2022-1-5", "2022-02-30", "2022", " 2022-01-05", "", None]
    dates_df = parse_creation_date(
        make_df(spark, "creation_date string", [(text,) for text in valid + invalid])
    )
    assert rows(dates_df) == [(parse_date(text),) for text in valid] + [(None,)] * len(
        invalid
    )


def test_only_dump_feed_keeps_records_with_null_doi(spark):
    records_df = make_df(spark, schemas.RECORD, [{"doi": None}, {"doi": ""}])
    empty_work = ("", "", "", "", None)
    assert rows(normalize.normalize_dump(records_df)) == [empty_work] * 2
    assert rows(normalize.normalize_backfill(records_df)) == [empty_work]
    assert rows(normalize.normalize_daily(records_df)) == [empty_work]


@pytest.mark.parametrize(
    "start, end",
    [
        (None, "2022-01-01"),
        ("2022-01-01", ""),
        ("20220101", "2022-02-01"),
        ("2022-02-30", "2022-03-01"),
    ]
    + [("2022-01-02", "2022-01-01")],
)
def test_invalid_date_ranges_are_rejected(start, end):
    with pytest.raises(ValueError):
        parse_date_range(start, end)
