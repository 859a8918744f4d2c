"""Tokenization, word counting and word filtering for text columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertone.functions.columns import evaluate_once
from papertone.functions.text import words
from papertone.operators.lookups import InlineLookup, SkewedRows, inline_lookup
from papertone.storage.scratch import staged

ABSTRACT = ("abstract",)
TITLE_AND_ABSTRACT = ("title", "abstract")

# Sentinel token that the tokenizer never produces.
WORK_COUNT_TOKEN = ""


def concat_text_columns(text_cols: Sequence[str]) -> Column:
    """Concatenate the given text columns, separated by spaces."""
    return F.concat_ws(" ", *text_cols) if len(text_cols) > 1 else F.col(text_cols[0])


def tokenize(works: DataFrame, text_cols: Sequence[str] = ABSTRACT) -> DataFrame:
    """Add `words`, the tokens of the given columns in order. Each text is tokenized once regardless of later use."""
    return works.withColumn(
        "words", evaluate_once(words(concat_text_columns(text_cols)))
    )


def with_work_count_token(tokenized: DataFrame) -> DataFrame:
    """Append `WORK_COUNT_TOKEN` to each work's `words`, so a single pass counts both words and works."""
    return tokenized.withColumn(
        "words", evaluate_once(F.array_append("words", WORK_COUNT_TOKEN))
    )


def _explode(
    tokenized: DataFrame, word_array: Column, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Explode `word_array`, projecting `keep_cols` first so they are evaluated per work rather than per word."""
    return (
        tokenized.select(*keep_cols, "words")
        .withColumn("word", F.explode(word_array))
        .drop("words")
    )


def explode_words(tokenized: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per word occurrence."""
    return _explode(tokenized, F.col("words"), keep_cols)


def explode_distinct_words(tokenized: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per distinct word in each work."""
    return _explode(tokenized, F.array_distinct("words"), keep_cols)


def count_words(tokenized: DataFrame, *keys: str) -> DataFrame:
    """Compute term frequency (`frequency`) and document frequency (`n_works`) by `keys` and word.

    Both take one pass and one shuffle of partial counts, with no row IDs. Each row's distinct words are
    prepended to its full word array, so an element's index determines which count it contributes to.
    """
    with_distinct = tokenized.withColumn(
        "distinct", evaluate_once(F.array_distinct("words"))
    )
    combined = with_distinct.select(
        *keys,
        F.size("distinct").alias("n_distinct"),
        F.concat("distinct", "words").alias("listed"),
    )
    exploded = combined.select(
        *keys, "n_distinct", F.posexplode_outer("listed").alias("index", "word")
    )
    is_distinct = F.col("index") < F.col("n_distinct")
    return (
        exploded.where(F.col("word").isNotNull())
        .groupBy(*keys, "word")
        .agg(
            F.count_if(~is_distinct).alias("frequency"),
            F.count_if(is_distinct).alias("n_works"),
        )
    )


def inline_word_lookup(word_table: DataFrame) -> InlineLookup | None:
    """Build a lookup of words, such as stop words, for array expressions. Return None if the table is too large."""
    return inline_lookup(
        word_table.select("word", F.lit(True).alias("is_listed")), "word", "is_listed"
    )


def mask_words(
    tokenized: DataFrame, word_table: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return `keep_cols` and `words`, replacing words found in `word_table` with null. The table can be any size."""
    if lookup := inline_word_lookup(word_table):
        masked = F.transform("words", lambda word: F.when(~lookup.has(word), word))
        return tokenized.select(*keep_cols, evaluate_once(masked).alias("words"))
    # Materialize the nondeterministic IDs immediately so a task retry cannot reassign them.
    with_ids = staged(
        tokenized.select(
            *keep_cols, "words", F.monotonically_increasing_id().alias("work")
        )
    )
    matches = SkewedRows(explode_distinct_words(with_ids, "work"), "word").join(
        word_table.select("word").distinct()
    )
    with_matches = with_ids.join(
        matches.groupBy("work").agg(F.collect_list("word").alias("held")),
        "work",
        "left",
    )
    masked = F.transform(
        "words",
        lambda word: F.when(~F.array_contains("held", word).eqNullSafe(True), word),
    )
    return with_matches.select(*keep_cols, evaluate_once(masked).alias("words"))


def content_words(
    works: DataFrame, stop_words: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return `keep_cols` and the abstract's `words` without stop words. Works with no remaining words are dropped."""
    filtered = mask_words(tokenize(works), stop_words, *keep_cols).withColumn(
        "words", evaluate_once(F.array_compact("words"))
    )
    return filtered.where(F.size("words") > 0)


def exclude_words(df: DataFrame, excluded: DataFrame, col: str = "word") -> DataFrame:
    """Drop rows whose `col` matches a `word` in `excluded`, such as the stop word table.

    Apply this to aggregated counts. If `excluded` is small enough to broadcast, Spark pushes the anti join below
    the aggregation; otherwise it joins the counts, which have no hot keys.
    """
    return df.join(excluded.select(F.col("word").alias(col)), col, "left_anti").select(
        *df.columns
    )
