"""Cursor pagination traversal for landed backfill pages.

A harvest starts at cursor '*' and follows each page's next cursor. It ends at an empty page, or when the next
cursor is missing, was already visited or has no page. Traversal uses only cursor links, never response bodies.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertone.functions.columns import total
from papertone.operators.lookups import SkewedRows
from papertone.sources.pages import get_first_successful_pages, is_valid_page
from papertone.storage.scratch import staged

FIRST_CURSOR = "*"
PAGE_KEY = ["harvest_id", "page_cursor"]

# About 10 MB of links. Larger harvests are traversed with joins instead of being collected into one task.
MAX_PAGES_PER_TASK = 50_000


def cursor_links(parsed: DataFrame) -> DataFrame:
    """Return one row per harvest and cursor that has a page. `follow` is the next cursor to visit."""
    pages = get_first_successful_pages(
        parsed, PAGE_KEY, ["fetched_at", "n_items", "next_cursor"]
    )
    return pages.withColumn(
        "follow", F.when(F.col("n_items") > 0, F.col("next_cursor"))
    ).drop("next_cursor")


def follow_cursors(links: DataFrame, is_start: Column | None = None) -> DataFrame:
    """Return the links that each harvest visits, with a 1-based `page_no`.

    `is_start` must select at most one starting link per harvest. It defaults to the link for `FIRST_CURSOR`.
    """
    start_condition = (
        F.col("page_cursor") == FIRST_CURSOR if is_start is None else is_start
    )
    columns = links.columns
    links = links.withColumn("is_start", start_condition)
    page_counts = links.groupBy("harvest_id").agg(F.count("*").alias("n_pages"))
    large_harvests = page_counts.where(F.col("n_pages") > MAX_PAGES_PER_TASK)
    if large_harvests.isEmpty():
        return _traverse_sequentially(links).select(*columns, "page_no")
    flagged = staged(SkewedRows(links, "harvest_id").join(large_harvests, "left"))
    small, large = (
        flagged.where(F.col("n_pages").isNull() == is_small).drop("n_pages")
        for is_small in (True, False)
    )
    return (
        _traverse_sequentially(small)
        .unionByName(_traverse_by_pointer_jumping(large))
        .select(*columns, "page_no")
    )


def _traversal_order(
    cursors: list[str], follows: list[str | None], starts: list[bool]
) -> list[int]:
    unvisited = {cursor: index for index, cursor in enumerate(cursors)}
    cursor = cursors[starts.index(True)] if True in starts else None
    order = []
    while cursor in unvisited:
        order.append(unvisited.pop(cursor))
        cursor = follows[order[-1]]
    return order


def _traverse_sequentially(links: DataFrame) -> DataFrame:
    """Traverse harvests link by link, many per task. The caller must check that each fits in one task."""

    @F.arrow_udf("array<int>")
    def compute_visit_order(
        cursors: pa.Array, next_cursors: pa.Array, start_flags: pa.Array
    ) -> pa.Array:
        orders = map(
            _traversal_order,
            cursors.to_pylist(),
            next_cursors.to_pylist(),
            start_flags.to_pylist(),
        )
        return pa.array(orders, pa.list_(pa.int32()))

    harvests = links.groupBy("harvest_id").agg(
        F.collect_list(F.struct(*links.columns)).alias("links")
    )
    traversed = harvests.withColumn(
        "order",
        compute_visit_order("links.page_cursor", "links.follow", "links.is_start"),
    )
    visited = F.transform(
        "order",
        lambda index, step: F.get("links", index).withField("page_no", step + 1),
    )
    return traversed.select(F.inline(visited))


def _traverse_by_pointer_jumping(links: DataFrame) -> DataFrame:
    """Traverse harvests of any length by pointer jumping, which doubles the distance covered in each iteration."""
    visited = staged(
        links.where("is_start").select(*PAGE_KEY, F.lit(1).alias("page_no"))
    )
    jumps = links.select(*PAGE_KEY, "follow")
    distance = 1
    n_visited = visited.count()
    while True:
        successors = visited.join(jumps, PAGE_KEY).select(
            "harvest_id", "follow", F.col("page_no") + distance
        )
        # A cycle revisits a page with a higher page number, so take the minimum to keep the first visit.
        visited = staged(
            visited.union(successors.dropna())
            .groupBy(*PAGE_KEY)
            .agg(F.min("page_no").alias("page_no"))
        )
        n_previous, n_visited = n_visited, visited.count()
        if n_visited == n_previous:
            return links.join(visited, PAGE_KEY)
        next_hop = jumps.toDF("harvest_id", "follow", "beyond")
        jumps = staged(
            jumps.join(next_hop, ["harvest_id", "follow"]).select(
                *PAGE_KEY, F.col("beyond").alias("follow")
            )
        )
        distance *= 2


def summarize_harvests(parsed: DataFrame, visited: DataFrame) -> DataFrame:
    """Return each harvest's stop reason ('broken', 'empty_page', 'no_cursor' or 'loop') and coverage counts."""
    harvests = parsed.groupBy("harvest_id").agg(
        F.count_distinct(F.when(is_valid_page(), F.col("page_cursor"))).alias(
            "n_pages"
        ),
        F.count_distinct(F.when(~is_valid_page(), F.col("response_id"))).alias(
            "n_failed"
        ),
    )
    visit_stats = visited.groupBy("harvest_id").agg(
        F.count("*").alias("n_visited"),
        total("n_items").alias("n_items"),
        F.max_by("n_items", "page_no").alias("n_last_items"),
        F.max_by("follow", "page_no").alias("page_cursor"),
    )
    # If the final next cursor has a page, traversal can only have stopped because that page was already visited.
    ends = visit_stats.join(
        cursor_links(parsed).select(*PAGE_KEY, F.lit(True).alias("seen_before")),
        PAGE_KEY,
        "left",
    )
    stop_reason = (
        F.when(F.col("n_visited") == 0, "broken")
        .when(F.col("n_last_items") == 0, "empty_page")
        .when(F.col("page_cursor").isNull(), "no_cursor")
        .when(F.col("seen_before"), "loop")
        .otherwise("broken")
    )
    return (
        harvests.join(ends, "harvest_id", "left")
        .fillna(0, ["n_visited", "n_items"])
        .select(
            "harvest_id",
            stop_reason.alias("ending"),
            "n_visited",
            (F.col("n_pages") - F.col("n_visited")).alias("n_unreached"),
            "n_failed",
            "n_items",
            F.when(
                stop_reason == "broken", F.coalesce("page_cursor", F.lit(FIRST_CURSOR))
            ).alias("missing_cursor"),
        )
    )
