"""Helpers for building test tables and comparing results. All works, names and DOIs in the tests are synthetic."""

import json
import math
from collections import Counter
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from papertone import schemas

WEIGHTS = {"good": 2, "great": 3, "bad": -2, "poor": -1, "plain": 0, "cutting-edge": 5}


def make_arrow_table(schema, records):
    """Build an Arrow table from tuples or dicts. Missing keys become nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            r if isinstance(r, dict) else dict(zip(arrow_schema.names, r))
            for r in records
        ],
        arrow_schema,
    )


def make_df(spark, schema, records):
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_parquet_file(path, schema, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, records), path)


def parse_date(text):
    return text and date.fromisoformat(text)


def work(
    doi="10.1/a",
    abstract="",
    created="2022-01-01",
    updated=None,
    title="",
    authors="",
    batch="batch",
):
    return (doi, title, authors, abstract, created, parse_date(updated), batch)


def store(spark, *works):
    return make_df(spark, schemas.STORE, works)


def lexicon(spark, weights=WEIGHTS):
    return make_df(spark, schemas.LEXICON, weights.items())


def stop_words(spark, *words):
    return make_df(spark, schemas.STOP_WORDS, [(word,) for word in words])


def item(doi, abstract="Good data.", created="2022-01-01"):
    """Build a raw API item that all three feeds flatten identically."""
    dates = {
        "date-time": f"{created}T10:00:00Z",
        "date-parts": [[int(part) for part in created.split("-")]],
    }
    return {
        "DOI": doi,
        "title": ["Title"],
        "abstract": f"<jats:p>{abstract}</jats:p>",
        "created": dates,
    }


def page(items, cursor=None, total=None):
    page_items = [
        item(entry) if entry is None or isinstance(entry, str) else entry
        for entry in items
    ]
    return json.dumps(
        {
            "message": {
                "items": page_items,
                "next-cursor": cursor,
                "total-results": total,
            }
        }
    )


def make_response(
    response_id,
    harvest,
    position,
    body,
    status=200,
    updated="2024-07-01",
    fetched="2024-07-01 12:00",
):
    """Build a cursor or offset response row, depending on whether `position` is a cursor or an offset."""
    return (
        response_id,
        harvest,
        parse_date(updated),
        position,
        datetime.fromisoformat(fetched),
        status,
        body,
    )


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset, ignoring order but counting duplicates."""
    return Counter(rows(df, *columns))


def values(df, column):
    return sorted(value for (value,) in rows(df, column))


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir, statement):
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def _sorted_rows(table):
    def sort_key(row):
        return [
            (value is None, value)
            for value, field in zip(row, table.schema)
            if field.type != pa.float64()
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_table(df, expected):
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for a, b in zip(actual_row, expected_row):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, abs_tol=1e-13)
            )
            assert is_close or a == b, (actual_row, expected_row)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class Stop(Exception):
    """Raised to simulate the application being interrupted."""


def fail_on_call(target, name, call_number):
    """Return a patch that raises `Stop` on the given call (1-based) and delegates all others to the original."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise Stop(name)
        return original(*args, **kwargs)

    return mock.patch.object(target, name, wrapper)
