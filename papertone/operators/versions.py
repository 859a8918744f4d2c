"""Deduplication and version history of works. The store is append-only, so a DOI has one row per delivery."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertone.functions.columns import has_doi
from papertone.operators.membership import prefilter_by_keys
from papertone.storage.scratch import staged

CONTENT = ("title", "authors", "abstract", "creation_date")


def _latest_row(works: DataFrame) -> tuple[Column, list[str]]:
    """Build the aggregate that selects a DOI's latest row, and the column paths that restore the input schema."""
    other_cols = [name for name in works.columns if name not in ("doi", *CONTENT)]
    recency_keys = (
        F.col("update_date").isNull().alias("undated"),
        (-F.unix_date("update_date")).alias("age"),
    )
    latest = F.min(F.struct(*recency_keys, *CONTENT, *other_cols)).alias("latest")
    return latest, [
        name if name == "doi" else f"latest.{name}" for name in works.columns
    ]


def latest_versions(works: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest row for each non-empty DOI, with optional aggregates over all of its rows.

    Rows are ranked by `update_date` descending, nulls last. Ties are broken by content and then the remaining
    columns, ascending, so the result is independent of arrival order. Using `min` instead of a window lets each
    task reduce a heavily duplicated DOI to one row before the shuffle.
    """
    latest, columns = _latest_row(works)
    grouped = works.where(has_doi()).groupBy("doi").agg(latest, *aggregates)
    return grouped.select(*columns, *grouped.columns[2:])


def current_works(works: DataFrame) -> DataFrame:
    """Return the latest row for each DOI, plus all rows without a DOI, which have no key to deduplicate on."""
    return latest_versions(works).unionByName(works.where(~has_doi()))


def current_works_with_counts(works: DataFrame) -> DataFrame:
    """Return the rows of `current_works` with `n_deliveries`, the number of input rows each one represents.

    The input is scanned once. Rows without a DOI are grouped only with exact duplicates in the same partition,
    then exploded back to their original row count.
    """
    latest, columns = _latest_row(works)
    fallback_key = F.when(~has_doi(), F.struct(F.spark_partition_id(), *works.columns))
    grouped = (
        works.withColumn("copies", fallback_key)
        .groupBy("doi", "copies")
        .agg(latest, F.count("*").alias("n_rows"))
    )
    n_deliveries = F.when(has_doi(), F.col("n_rows")).otherwise(1)
    n_output_rows = F.when(has_doi(), 1).otherwise(F.col("n_rows")).cast("int")
    exploded = grouped.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(True), n_output_rows))
    )
    return exploded.select(*columns, n_deliveries.alias("n_deliveries"))


def candidate_versions(works: DataFrame, matches: DataFrame) -> DataFrame:
    """Prefilter works to all versions of the DOIs in `matches`. The result may include false positives.

    No other DOI can have a matching latest version, so deduplicating only these rows reduces the text shuffled.
    """
    return prefilter_by_keys(works, staged(matches.where(has_doi()).select("doi")))


def version_history(works: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per DOI and run of equal content, with validity dates and changed columns.

    Deliveries are first deduplicated by DOI and day, so window partitions are bounded by the date range.
    """
    deliveries = (
        works.where(has_doi())
        .groupBy("doi", "update_date")
        .agg(F.min(F.struct(*CONTENT)).alias("content"))
    )
    doi_window = Window.partitionBy("doi").orderBy("update_date")
    unbounded_window = doi_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_previous = deliveries.withColumns(
        {
            "previous": F.lag("content").over(doi_window),
            "delivery_no": F.row_number().over(doi_window),
            "n_all": F.count("*").over(unbounded_window),
        }
    )
    content = F.col("content")
    previous = F.col("previous")
    changed_cols = (
        F.when(previous.isNotNull() & ~content[name].eqNullSafe(previous[name]), name)
        for name in CONTENT
    )
    next_version_start = F.coalesce(
        F.lead("delivery_no").over(doi_window), F.col("n_all") + 1
    )
    return with_previous.where(~content.eqNullSafe(previous)).select(
        "doi",
        F.row_number().over(doi_window).alias("version_no"),
        F.col("update_date").alias("valid_from"),
        F.lead("update_date").over(doi_window).alias("valid_to"),
        (next_version_start - F.col("delivery_no")).alias("n_deliveries"),
        F.concat_ws(",", *changed_cols).alias("changed"),
        "content.*",
    )
