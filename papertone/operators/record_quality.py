"""Data quality reports on raw records: missing fields and mismatches between the feeds' normalization rules."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertone import schemas
from papertone.functions.columns import is_blank, is_first_exploded_row
from papertone.functions.dates import format_month
from papertone.operators.normalize import (
    date_from_iso,
    date_from_parts,
    date_from_text,
    jats_paragraphs,
    strip_jats,
)
from papertone.sources.dumps import parse_dump_files
from papertone.sources.pages import deduplicate_responses, DOI_ONLY_SCHEMA
from papertone.storage.scratch import staged

# Generic item schema that captures every top-level key.
_ANY_ITEM = "map<string, string>"


def compare_abstract_rules(records: DataFrame) -> DataFrame:
    """Clean each abstract with both rules and add a `verdict` on the daily result: 'same', 'lost' or 'differs'."""
    with_abstract = records.where(~is_blank(F.col("abstract")))
    cleaned = jats_paragraphs(
        strip_jats(with_abstract, output="stripped"), output="paragraphs"
    )
    paragraphs = F.col("paragraphs")
    verdict = (
        F.when(paragraphs == F.col("stripped"), "same")
        .when(paragraphs == "", "lost")
        .otherwise("differs")
    )
    return cleaned.select(
        "record_id", "stripped", "paragraphs", verdict.alias("verdict")
    )


def compare_date_rules(records: DataFrame) -> DataFrame:
    """Parse each record's creation date with all three rules and flag whether they `agree`."""
    dates = date_from_text(records, output="from_text")
    dates = date_from_parts(dates, output="from_parts")
    dates = date_from_iso(dates, output="from_iso")
    dates_match = (F.col("from_text") == F.col("from_parts")) & (
        F.col("from_parts") == F.col("from_iso")
    )
    return dates.select(
        "record_id", "from_text", "from_parts", "from_iso", dates_match.alias("agree")
    )


def missing_fields(records: DataFrame) -> DataFrame:
    """Count the records missing each field the store needs, per feed and harvest month."""
    first_parts = F.get("created.date_parts", 0)
    year, month, day = (F.get(first_parts, index) for index in range(3))
    missing_checks = {
        "no_doi": is_blank(F.col("doi")),
        "no_title": is_blank(F.get("title", 0)),
        "no_authors": F.coalesce(F.array_size("author"), F.lit(0)) == 0,
        "partial_names": F.exists(
            "author", lambda author: is_blank(author.given) | is_blank(author.family)
        ),
        "no_abstract": is_blank(F.col("abstract")),
        "no_date_time": is_blank(F.col("created.date_time")),
        "no_date_parts": year.isNull() | month.isNull() | day.isNull(),
    }
    update_month = F.coalesce(format_month(F.col("update_date")), F.lit("none")).alias(
        "update_month"
    )
    counts = (
        F.count_if(condition).alias(name) for name, condition in missing_checks.items()
    )
    return records.groupBy("feed", update_month).agg(
        F.count("*").alias("n_records"), *counts
    )


def profile_item_keys(
    files: DataFrame, cursor_responses: DataFrame, offset_responses: DataFrame
) -> DataFrame:
    """Count how often each top-level key of the raw items is present, null and absent, per feed."""

    def to_null_flags(parsed: DataFrame, feed: str) -> DataFrame:
        """Replace each value with an is-null flag, so that deduplication does not shuffle the text."""
        null_flags = F.transform(
            "items",
            lambda item: F.transform_values(item, lambda _, value: value.isNull()),
        )
        return parsed.withColumns({"feed": F.lit(feed), "items": null_flags})

    feeds = (
        to_null_flags(parse_dump_files(files, _ANY_ITEM), "dump"),
        deduplicate_responses(
            to_null_flags(DOI_ONLY_SCHEMA(cursor_responses, _ANY_ITEM), "backfill")
        ),
        deduplicate_responses(
            to_null_flags(DOI_ONLY_SCHEMA(offset_responses, _ANY_ITEM), "daily")
        ),
    )
    items = reduce(
        DataFrame.union,
        (feed.select("feed", F.explode("items").alias("item")) for feed in feeds),
    )
    keys = items.select(
        "*",
        F.posexplode_outer(F.array_distinct(F.map_keys("item"))).alias(
            "index", "item_key"
        ),
    )
    counts = staged(
        keys.groupBy("feed", "item_key").agg(
            F.count("*").alias("n_present"),
            F.count_if(F.try_element_at("item", "item_key")).alias("n_null"),
            F.count_if(is_first_exploded_row("index")).alias("n_first"),
        )
    )
    item_counts = counts.groupBy("feed").agg(F.sum("n_first").alias("n_items"))
    return (
        counts.where(F.col("item_key").isNotNull())
        .join(item_counts, "feed")
        .select(
            "feed",
            "item_key",
            "n_present",
            "n_null",
            (F.col("n_items") - F.col("n_present")).alias("n_absent"),
            F.col("item_key").isin(*schemas.ITEM_KEYS).alias("is_read"),
        )
    )
