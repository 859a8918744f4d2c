"""Offset pagination traversal for landed daily pages.

A run visits offsets 0, 20, 40... while they are below its total, and ends early at an offset with no page.
The total starts at 1 and is updated by every visited page that reports one. Run length is unbounded, so pages
are only ever grouped in blocks of consecutive offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertone.functions.columns import has_doi, is_first_exploded_row
from papertone.functions.dates import DateLike, parse_date
from papertone.operators.series import calendar
from papertone.sources.pages import get_first_successful_pages

# Number of items the API returns per page.
PAGE_SIZE = 20

# Offsets are 32-bit integers, so a run has at most about 100,000 blocks.
OFFSETS_PER_BLOCK = 20_000


def _block(offset: Column) -> Column:
    return F.floor(offset / OFFSETS_PER_BLOCK)


def _aligned_pages(parsed: DataFrame, keep: Sequence[str], page_size: int) -> DataFrame:
    offset = F.col("page_offset")
    return get_first_successful_pages(
        parsed.where((offset >= 0) & (offset % page_size == 0)),
        ["run_id", "page_offset"],
        keep,
    )


def _candidate_end_offsets(parsed: DataFrame, page_size: int) -> DataFrame:
    """Return each page's candidate end offsets for its run: a 'gap' right after it, and the 'total' it reports.

    A candidate is superseded by the next one of the same `kind` if that one's page offset is below its `reach`.
    """
    runs = parsed.groupBy("run_id").agg(F.min("update_date").alias("update_date"))
    # A sentinel page before offset 0 holds the run's date and the initial total.
    sentinel_pages = runs.withColumns(
        {"page_offset": F.lit(-page_size), "total_results": F.lit(1)}
    )
    pages = _aligned_pages(parsed, ["total_results"], page_size).unionByName(
        sentinel_pages, allowMissingColumns=True
    )
    next_offset = F.col("page_offset").cast("bigint") + page_size
    reported_total = F.col("total_results")
    gap_candidate = (F.lit("gap"), next_offset, next_offset + 1)
    total_candidate = (
        F.lit("total"),
        F.greatest(next_offset, reported_total),
        reported_total,
    )
    candidates = F.stack(F.lit(2), *gap_candidate, *total_candidate).alias(
        "kind", "end", "reach"
    )
    return pages.select("run_id", "update_date", "page_offset", candidates).where(
        F.col("reach").isNotNull()
    )


def run_extents(parsed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per run with its date, the exclusive `end_offset` of its visited pages and a `complete` flag.

    A run ends at the first candidate end offset that is not superseded. Candidates are resolved within each block
    of offsets, except for the block's last one, which is compared with the first candidate of the next block.
    """
    block_window = Window.partitionBy("run_id", "kind", "block").orderBy("page_offset")
    blocks = (
        _candidate_end_offsets(parsed, page_size)
        .withColumn("block", _block(F.col("page_offset")))
        .withColumn("next_offset", F.lead("page_offset").over(block_window))
        .groupBy("run_id", "kind", "block")
        .agg(
            F.min("update_date").alias("update_date"),
            F.min("page_offset").alias("first_offset"),
            F.min(F.when(F.col("next_offset") >= F.col("reach"), F.col("end"))).alias(
                "inner_end"
            ),
            F.max_by("end", "page_offset").alias("last_end"),
            F.max_by("reach", "page_offset").alias("last_reach"),
        )
    )
    next_offset = F.lead("first_offset").over(
        Window.partitionBy("run_id", "kind").orderBy("block")
    )
    last_end = F.when(
        next_offset.isNull() | (next_offset >= F.col("last_reach")), F.col("last_end")
    )
    end_by_total = F.min(F.when(F.col("kind") == "total", F.col("end")))
    return (
        blocks.repartition("run_id")
        .withColumn("end", F.least("inner_end", last_end))
        .groupBy("run_id")
        .agg(
            F.min("update_date").alias("update_date"),
            F.min("end").alias("end_offset"),
            (F.min("end") == end_by_total).alias("complete"),
        )
    )


def visited_offsets(
    parsed: DataFrame,
    extents: DataFrame,
    keep: Sequence[str] = (),
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the pages that each run visits, with their `response_id` and the `keep` columns."""
    blocks = F.explode(F.sequence(F.lit(0), _block(F.col("end_offset")))).alias("block")
    pages = _aligned_pages(parsed, keep, page_size).withColumn(
        "block", _block(F.col("page_offset"))
    )
    pages_with_end = pages.join(
        extents.select("run_id", "end_offset", blocks), ["run_id", "block"]
    )
    return pages_with_end.where(F.col("page_offset") < F.col("end_offset")).drop(
        "block", "end_offset"
    )


def audit_runs(
    parsed: DataFrame, extents: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Report each run's visited page count, missing offset, first and last totals, and duplicate DOI count."""
    visited = visited_offsets(parsed, extents, ["total_results", "items"], page_size)
    items = visited.select("*", F.posexplode_outer("items.DOI").alias("index", "doi"))
    offset_with_total = F.when(F.col("total_results").isNotNull(), F.col("page_offset"))
    n_dois = F.count_distinct(F.when(has_doi(), F.col("doi")))
    run_stats = items.groupBy("run_id").agg(
        F.count_if(is_first_exploded_row("index")).alias("n_visited"),
        F.min_by("total_results", offset_with_total).alias("first_total"),
        F.max_by("total_results", offset_with_total).alias("last_total"),
        F.count("index").alias("n_items"),
        n_dois.alias("n_dois"),
        (F.count_if(has_doi()) - n_dois).alias("n_repeats"),
    )
    missing_offset = F.when(~F.col("complete"), F.col("end_offset").cast("int")).alias(
        "missing_offset"
    )
    return (
        extents.join(run_stats, "run_id", "left")
        .fillna(0, ["n_visited", "n_items", "n_dois", "n_repeats"])
        .select(
            "run_id",
            "n_visited",
            missing_offset,
            "first_total",
            "last_total",
            "n_items",
            "n_dois",
            "n_repeats",
        )
    )


def catch_up_days(extents: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Return each day's harvest `status` and, for incomplete days, the date to refetch from."""
    runs = extents.groupBy("update_date").agg(
        F.count("*").alias("n_runs"), F.count_if("complete").alias("n_complete")
    )
    days = (
        calendar(extents.sparkSession, start, end, "update_date")
        .join(runs, "update_date", "left")
        .fillna(0)
    )
    is_complete = F.col("n_complete") > 0
    last_complete = F.max(F.when(is_complete, F.col("update_date"))).over(
        Window.orderBy("update_date")
    )
    return days.withColumns(
        {
            "status": F.when(is_complete, "complete")
            .when(F.col("n_runs") > 0, "unfinished")
            .otherwise("skipped"),
            "fetch_since": F.when(
                ~is_complete,
                F.coalesce(last_complete, F.lit(str(parse_date(start))).cast("date")),
            ),
        }
    )
