"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Check for null or ''. The result is never null, and the predicate can be pushed down to a Parquet scan."""
    return text.isNull() | (text == "")


def has_doi() -> Column:
    """Check that the DOI is neither null nor empty. DOIs are compared verbatim, including case and whitespace."""
    return ~is_blank(F.col("doi"))


def total(values: Column | str) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def source_file_name() -> Column:
    """Return the decoded name of a row's source file, which Spark reports URL-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def is_first_exploded_row(index: Column | str) -> Column:
    """Flag the first `posexplode_outer` output row of each input row, so input rows can still be counted."""
    return F.coalesce(index, F.lit(0)) == 0


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row in `withColumn`.

    Spark inlines a projected expression into every filter it pushes down, which would repeat tokenization or
    parsing for each reference. Exploding a single-element array blocks that pushdown and yields exactly one row.
    """
    return F.explode(F.array(expr))
