"""Landed answers of the works API: `{"message": {"items": [...], "next-cursor": ..., "total-results": ...}}`.

A response is one attempt at one request. It is a page if its status is 200 and its body is valid JSON.
Rows with the same `response_id` are copies of one response.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertone import schemas
from papertone.sources.json_bodies import explode_items, with_document
from papertone.storage.quarantine import WHOLE_RECORD_ITEM_NO

# Item schema for jobs that only count items, so the parser skips all other fields.
DOI_ONLY = "struct<DOI: string>"


def is_valid_page() -> Column:
    """Return a predicate matching parsed responses with no HTTP or JSON error."""
    return F.col("failure").isNull()


def DOI_ONLY_SCHEMA(
    responses: DataFrame, item_schema: str = schemas.ITEM, body_col: str = "body"
) -> DataFrame:
    """Parse the JSON bodies of API responses.

    Adds `failure` ('http_error', 'bad_json' or null), `items`, `n_items`, `next_cursor` and `total_results`.
    """
    is_http_ok = F.col("http_status").eqNullSafe(200)
    fields = f"message: struct<items: array<{item_schema}>, `next-cursor`: string, `total-results`: bigint>"
    message = F.col("document.message")
    parsed = with_document(responses, F.when(is_http_ok, F.col(body_col)), fields)
    return parsed.select(
        *responses.columns,
        F.when(~is_http_ok, "http_error")
        .when(~F.col("is_json"), "bad_json")
        .alias("failure"),
        message["items"].alias("items"),
        F.coalesce(F.array_size(message["items"]), F.lit(0)).alias("n_items"),
        message["next-cursor"].alias("next_cursor"),
        message["total-results"].alias("total_results"),
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by `response_id`. Duplicates within a partition are dropped before the shuffle."""
    return responses.dropDuplicates(["response_id"])


def get_first_successful_pages(
    parsed: DataFrame, request_keys: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest valid page for each request, ignoring failed attempts and later responses."""
    first_page = F.min(F.struct("response_id", *keep_cols)).alias("page")
    return (
        parsed.where(is_valid_page())
        .groupBy(*request_keys)
        .agg(first_page)
        .select(*request_keys, "page.*")
    )


def unwrap_api_pages(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Explode deduplicated pages into one parsed record per item, with `response_id`, `update_date` and `item_no`."""
    return explode_items(
        deduplicate_responses(DOI_ONLY_SCHEMA(responses, body_col=body_col)),
        "response_id",
        "update_date",
    )


def with_rejects(parsed: DataFrame) -> DataFrame:
    """Replace `body` with `rejects`: the whole response if it is not a valid page, otherwise its items with no DOI."""

    def build_reject(item_no: Column, reason: Column, content: Column) -> Column:
        return F.struct(
            item_no.alias("item_no"), reason.alias("reason"), content.alias("content")
        )

    raw_items = F.from_json("body", "message struct<items: array<string>>")["message"][
        "items"
    ]
    invalid_items = F.zip_with(
        "items", raw_items, lambda item, raw: F.when(item["DOI"].isNull(), raw)
    )
    candidates = F.transform(
        invalid_items,
        lambda raw, index: build_reject(index + 1, F.lit("missing_doi"), raw),
    )
    rejects = F.when(
        ~is_valid_page(),
        F.array(
            build_reject(F.lit(WHOLE_RECORD_ITEM_NO), F.col("failure"), F.col("body"))
        ),
    ).when(
        F.exists("items", lambda item: item["DOI"].isNull()),
        F.filter(candidates, lambda x: x.content.isNotNull()),
    )
    return parsed.withColumn("rejects", rejects).drop("body")


def response_rejects(validated: DataFrame, feed: str) -> DataFrame:
    """Convert the output of `with_rejects` to the quarantine schema, dropping duplicate rejects."""
    origin = F.col("response_id").cast("string").alias("origin")
    rejects = validated.select(
        F.lit(feed).alias("feed"), origin, F.inline_outer("rejects")
    )
    return rejects.where(F.col("reason").isNotNull()).dropDuplicates(
        ["feed", "origin", "item_no"]
    )
