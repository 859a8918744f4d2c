"""Normalization of decoded records into the flat works schema.

The three feeds handle titles and authors the same way, but each has its own rules for abstracts and dates:

    feed      abstract                  creation date                      missing DOI
    dump      JATS tags stripped        first dddd-dd-dd in date_time      kept, with doi ''
    backfill  JATS tags stripped        first list of date_parts           rejected
    daily     text of bare <jats:p>     date_time, if valid ISO 8601       rejected
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertone import schemas
from papertone.functions.columns import null_to_empty
from papertone.functions.dates import (
    date_of_iso,
    date_of_parts,
    extract_date_string,
    to_date_strict,
)
from papertone.functions.markup import paragraph_text, without_jats_tags
from papertone.functions.metadata import format_authors, main_title


@dataclass(frozen=True)
class FeedRules:
    """Per-feed rules for cleaning abstracts and parsing creation dates."""

    abstract: Callable[[Column], Column]
    creation_date: Callable[[Column], Column]
    needs_doi: bool


FEEDS = {
    "dump": FeedRules(
        without_jats_tags,
        lambda created: to_date_strict(extract_date_string(created.date_time)),
        False,
    ),
    "backfill": FeedRules(
        without_jats_tags, lambda created: date_of_parts(created.date_parts), True
    ),
    "daily": FeedRules(
        paragraph_text, lambda created: date_of_iso(created.date_time), True
    ),
}


def first_title(
    records: DataFrame, col: str = "title", output: str = "title"
) -> DataFrame:
    """Add the first title, or '' if there is none."""
    return records.withColumn(output, main_title(F.col(col)))


def flatten_authors(
    records: DataFrame, col: str = "author", output: str = "authors"
) -> DataFrame:
    """Add the authors formatted as a single string."""
    return records.withColumn(output, format_authors(F.col(col)))


def strip_jats(
    records: DataFrame, col: str = "abstract", output: str = "abstract"
) -> DataFrame:
    """Add the abstract with JATS tags stripped (the dump and backfill rule)."""
    return records.withColumn(output, without_jats_tags(F.col(col)))


def jats_paragraphs(
    records: DataFrame, col: str = "abstract", output: str = "abstract"
) -> DataFrame:
    """Add the abstract text extracted from bare <jats:p> elements (the daily feed rule)."""
    return records.withColumn(output, paragraph_text(F.col(col)))


def date_from_text(
    records: DataFrame, col: str = "created.date_time", output: str = "creation_date"
) -> DataFrame:
    """Add the dump's creation date as a string, or ''. The date is not validated, so 2021-02-30 is possible."""
    return records.withColumn(output, null_to_empty(extract_date_string(F.col(col))))


def date_from_parts(
    records: DataFrame, col: str = "created.date_parts", output: str = "creation_date"
) -> DataFrame:
    """Add the backfill's creation date as a string, or ''."""
    return records.withColumn(
        output, null_to_empty(date_of_parts(F.col(col)).cast("string"))
    )


def date_from_iso(
    records: DataFrame, col: str = "created.date_time", output: str = "creation_date"
) -> DataFrame:
    """Add the daily feed's creation date as a string, or ''."""
    return records.withColumn(
        output, null_to_empty(date_of_iso(F.col(col)).cast("string"))
    )


def is_loadable(feed: Column) -> Column:
    """Return whether a record comes from a known feed and has a DOI if that feed requires one."""
    doi_optional_feeds = [name for name, rules in FEEDS.items() if not rules.needs_doi]
    return F.coalesce(
        feed.isin(doi_optional_feeds) | (feed.isin(*FEEDS) & F.col("doi").isNotNull()),
        F.lit(False),
    )


def normalize(records: DataFrame, feed: Column) -> DataFrame:
    """Flatten each loadable record using its feed's rules. Columns that are not record fields pass through."""

    def apply_feed_rule(rule: Callable[[FeedRules], Column]) -> Column:
        return F.coalesce(
            *(F.when(feed == name, rule(rules)) for name, rules in FEEDS.items())
        )

    return _flatten(
        records.where(is_loadable(feed)),
        abstract=apply_feed_rule(lambda rules: rules.abstract(F.col("abstract"))),
        creation_date=apply_feed_rule(
            lambda rules: rules.creation_date(F.col("created"))
        ),
    )


def normalize_feed(records: DataFrame, feed: str) -> DataFrame:
    """Flatten records from a single feed."""
    rules = FEEDS[feed]
    loadable = records.where(F.col("doi").isNotNull()) if rules.needs_doi else records
    return _flatten(
        loadable,
        rules.abstract(F.col("abstract")),
        rules.creation_date(F.col("created")),
    )


def normalize_dump(records: DataFrame) -> DataFrame:
    """Flatten records using the dump rules."""
    return normalize_feed(records, "dump")


def normalize_backfill(records: DataFrame) -> DataFrame:
    """Flatten records using the backfill rules."""
    return normalize_feed(records, "backfill")


def normalize_daily(records: DataFrame) -> DataFrame:
    """Flatten records using the daily feed rules."""
    return normalize_feed(records, "daily")


def _flatten(records: DataFrame, abstract: Column, creation_date: Column) -> DataFrame:
    passthrough_cols = [
        name
        for name in records.columns
        if name not in (*schemas.WORK_COLUMNS, "author", "created")
    ]
    return records.select(
        *passthrough_cols,
        null_to_empty("doi").alias("doi"),
        main_title(F.col("title")).alias("title"),
        format_authors(F.col("author")).alias("authors"),
        abstract.alias("abstract"),
        creation_date.alias("creation_date"),
    )
