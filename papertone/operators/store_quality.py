"""Data quality reports for the store: ingest volume, arrival lag, duplicates and residual markup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertone import schemas
from papertone.functions.columns import has_doi, total
from papertone.functions.dates import format_month
from papertone.functions.markup import entity_names, tag_names
from papertone.operators.filters import filter_valid_dates
from papertone.operators.normalize import FEEDS
from papertone.operators.ranking import quantile, top_per_group, with_cumulative_counts
from papertone.operators.tokens import count_words

# Number of rows to preview per load.
PREVIEW_ROWS = 20


def ingest_counts(works: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """Count records, distinct DOIs and first-seen DOIs (`n_new_dois`) per batch."""
    batch_counts = works.groupBy(batch_col).agg(
        F.max("update_date").alias("update_date"),
        F.count("*").alias("n_records"),
        F.count_if(~has_doi()).alias("n_without_doi"),
        F.count_distinct(F.when(has_doi(), F.col("doi"))).alias("n_dois"),
    )
    first_batch = F.min(F.struct("update_date", batch_col))[batch_col].alias(batch_col)
    first_batch_by_doi = works.where(has_doi()).groupBy("doi").agg(first_batch)
    new_doi_counts = first_batch_by_doi.groupBy(batch_col).agg(
        F.count("*").alias("n_new_dois")
    )
    return batch_counts.join(new_doi_counts, batch_col, "left").fillna(
        0, ["n_new_dois"]
    )


def preview_works(works: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `n` rows per harvest day, ordered by column values so the preview is deterministic."""
    load_day = F.coalesce(F.col("update_date").cast("string"), F.lit("dump")).alias(
        "load_day"
    )
    preview = top_per_group(
        works.select(load_day, *schemas.WORK_COLUMNS),
        ["load_day"],
        schemas.WORK_COLUMNS,
        n,
    )
    return preview.select("load_day", "position", *schemas.WORK_COLUMNS)


def feed_overlap(works: DataFrame, records: DataFrame) -> DataFrame:
    """Count DOIs and rows for each combination of sources (the store and landed feeds) that a DOI appears in."""
    landed = records.where(F.col("feed").isin(*FEEDS)).select("doi", "feed")
    combined = (
        works.select("doi", F.lit("store").alias("feed")).union(landed).where(has_doi())
    )
    sources = ("store", *FEEDS)
    is_stored = F.col("feed") == "store"
    doi_membership = combined.groupBy("doi").agg(
        *(
            F.bool_or(F.col("feed") == source).alias(f"in_{source}")
            for source in sources
        ),
        F.count_if(is_stored).alias("n_stored"),
        F.count_if(~is_stored).alias("n_landed"),
    )
    return doi_membership.groupBy(*(f"in_{source}" for source in sources)).agg(
        F.count("*").alias("n_dois"),
        F.sum("n_stored").alias("n_stored_rows"),
        F.sum("n_landed").alias("n_landed_rows"),
    )


def arrival_lag(works: DataFrame) -> DataFrame:
    """Summarize the lag in days between creation and arrival, per harvest month.

    Quantiles are exact. They use a histogram by harvest and creation date, whose size is bounded by the date range.
    """
    harvested = filter_valid_dates(works).where(F.col("update_date").isNotNull())
    histogram = (
        harvested.groupBy("update_date", "creation_date")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "update_month": format_month(F.col("update_date")),
                "lag": F.datediff("update_date", "creation_date"),
            }
        )
    )
    lag, n = F.col("lag"), F.col("n")
    return (
        with_cumulative_counts(histogram, "update_month", "lag")
        .groupBy("update_month")
        .agg(
            F.sum(n).alias("n_rows"),
            total(F.when(lag == 0, n)).alias("n_same_day"),
            total(F.when(lag < 0, n)).alias("n_negative"),
            quantile("lag", 50).alias("median_lag"),
            quantile("lag", 90).alias("p90_lag"),
            F.max(lag).alias("max_lag"),
            F.count_distinct("creation_date").alias("n_days_touched"),
        )
    )


def find_residual_markup(works: DataFrame) -> DataFrame:
    """Count tags and entities left in titles and abstracts after cleaning. Their names end up counted as words."""
    markup_structs = [
        F.struct(
            F.lit(field).alias("field"),
            F.lit(kind).alias("kind"),
            extract_names(F.col(field)).alias("words"),
        )
        for field in ("title", "abstract")
        for kind, extract_names in (("tag", tag_names), ("entity", entity_names))
    ]
    markup = works.select(F.inline(F.array(*markup_structs))).where(F.size("words") > 0)
    return count_words(markup, "field", "kind").toDF(
        "field", "kind", "name", "n_occurrences", "n_works"
    )


def find_doi_variants(works: DataFrame) -> DataFrame:
    """Find DOIs stored in multiple variants that differ only in case or leading and trailing spaces.

    Versions are matched on the raw DOI, so each variant is treated as a separate work.
    """
    variant_counts = (
        works.where(has_doi()).groupBy("doi").agg(F.count("*").alias("n_rows"))
    )
    by_normalized_doi = variant_counts.groupBy(
        F.lower(F.trim("doi")).alias("plain_doi")
    ).agg(
        F.count("*").alias("n_spellings"),
        F.sum("n_rows").alias("n_rows"),
        F.min_by("doi", F.struct(-F.col("n_rows"), "doi")).alias("usual_spelling"),
    )
    return by_normalized_doi.where(F.col("n_spellings") > 1)
