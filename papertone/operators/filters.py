"""Date and keyword filters for works."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertone.functions.dates import (
    DateLike,
    parse_date,
    parse_date_range,
    to_date_strict,
)
from papertone.functions.text import (
    count_phrase,
    contains_phrase,
    tokenize_keyword,
    may_contain_any,
)
from papertone.operators.tokens import ABSTRACT, concat_text_columns, tokenize


def filter_updated(
    df: DataFrame, start: DateLike, end: DateLike | None = None
) -> DataFrame:
    """Keep rows harvested on or after `start` and, if `end` is given, on or before `end`."""
    if end is None:
        return df.where(F.col("update_date") >= str(parse_date(start, "start date")))
    start_date, end_date = parse_date_range(start, end)
    return df.where(F.col("update_date").between(str(start_date), str(end_date)))


def parse_creation_date(works: DataFrame) -> DataFrame:
    """Parse `creation_date` as a date. Invalid values become null."""
    return works.withColumn("creation_date", to_date_strict(F.col("creation_date")))


def filter_valid_dates(works: DataFrame) -> DataFrame:
    """Keep works with a valid `creation_date`, parsed as a date."""
    return parse_creation_date(works).where(F.col("creation_date").isNotNull())


def is_created_between(start: DateLike, end: DateLike) -> Column:
    """Return the `filter_created` predicate, for jobs that also keep works outside the range."""
    return to_date_strict(F.col("creation_date")).between(
        *map(str, parse_date_range(start, end))
    )


def filter_created(works: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Keep works created from `start` to `end` inclusive, with `creation_date` parsed as a date.

    YYYY-MM-DD strings sort chronologically, so the filter is applied to the stored column and pushed down to the
    Parquet scan. On a compacted store, the bounds also prune the month partitions.
    """
    start_date, end_date = map(str, parse_date_range(start, end))
    if "creation_month" in works.columns:
        works = works.where(
            F.col("creation_month").between(start_date[:7], end_date[:7])
        ).drop("creation_month")
    return filter_valid_dates(
        works.where(F.col("creation_date").between(start_date, end_date))
    )


def filter_keyword(
    works: DataFrame, keyword: str, text_cols: Sequence[str] = ABSTRACT
) -> DataFrame:
    """Keep works whose text contains the keyword as a contiguous phrase, and add their `words`.

    Matching ignores case and punctuation, and the keyword is never treated as a pattern. A substring prefilter
    runs first, so only the few candidate texts are tokenized.
    """
    phrase = tokenize_keyword(keyword)
    candidates = works.where(
        may_contain_any(concat_text_columns(text_cols), [max(phrase, key=len)])
    )
    return tokenize(candidates, text_cols).where(contains_phrase("words", phrase))


def matching_works(
    works: DataFrame,
    keyword: str,
    start: DateLike,
    end: DateLike,
    text_cols: Sequence[str] = ABSTRACT,
) -> DataFrame:
    """Return a chart's input: works created in the date range that mention the keyword, with their `words`."""
    return filter_keyword(filter_created(works, start, end), keyword, text_cols)


def mark_matches(
    works: DataFrame, keyword: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Flag whether each work `matches` the keyword and date range. Works that fail the prefilter get no `words`."""
    phrase = tokenize_keyword(keyword)
    abstract = F.col("abstract")
    candidate = F.when(
        is_created_between(start, end)
        & may_contain_any(abstract, [max(phrase, key=len)]),
        abstract,
    )
    tokenized = tokenize(works.withColumn("candidate", candidate), ["candidate"]).drop(
        "candidate"
    )
    return tokenized.withColumn("matches", contains_phrase("words", phrase))


def search_works(
    works: DataFrame,
    keyword: str,
    start: DateLike,
    end: DateLike,
    text_cols: Sequence[str] = ABSTRACT,
) -> DataFrame:
    """List the matching works with the number of times each mentions the keyword."""
    mentions = count_phrase("words", tokenize_keyword(keyword)).alias("n_mentions")
    matches = matching_works(works, keyword, start, end, text_cols)
    return matches.select("doi", "title", "creation_date", "update_date", mentions)
