"""Word count and word cloud queries. Duplicate rows are included unless a query states otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.functions.dates import DateLike
from papertone.jobs.word_counts import WordCountTable, diff_word_counts
from papertone.jobs.word_tables import (
    build_word_index,
    search_index,
    get_word_index_table,
)
from papertone.operators import clouds, tokens, vocabulary
from papertone.operators.clouds import CLOUD_SIZE
from papertone.plans.defaults import KEYWORD, START, YEAR_END
from papertone.sources.data_folder import read_spread, read_table
from papertone.storage.scratch import new_scratch_path


def _read_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored works and the stop words."""
    return read_spread(spark, data_dir, "stored_works"), read_table(
        spark, data_dir, "stop_words"
    )


def word_cloud(spark: SparkSession, data_dir: str, *, k: int = CLOUD_SIZE) -> DataFrame:
    """Return the `k` most frequent words across all abstracts, with their display weights."""
    return clouds.word_cloud(*_read_corpus(spark, data_dir), k)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each abstract into one row per token, with its 1-based position."""
    tokenized = tokens.tokenize(read_spread(spark, data_dir, "stored_works"))
    occurrences = tokenized.select(
        "doi", "source_file", F.posexplode("words").alias("position", "word")
    )
    return occurrences.withColumn("position", F.col("position") + 1)


def top_words(spark: SparkSession, data_dir: str, *, k: int = CLOUD_SIZE) -> DataFrame:
    """Return the top `k` words across all abstracts, ranked by frequency."""
    return clouds.top_words(clouds.word_frequencies(*_read_corpus(spark, data_dir)), k)


def word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display weight of every word in the abstracts."""
    return clouds.word_weights(clouds.word_frequencies(*_read_corpus(spark, data_dir)))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word frequencies separately for titles and abstracts, excluding stop words."""
    return vocabulary.frequencies_by_field(*_read_corpus(spark, data_dir))


def word_counts_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    counted_through: DateLike = YEAR_END,
    output: str | None = None
) -> DataFrame:
    """Write word counts for the current works as of a harvest date, refresh them, and return the diff."""
    works, stop_words = (
        read_table(spark, data_dir, table) for table in ("stored_works", "stop_words")
    )
    counts_table = WordCountTable(
        spark, output or new_scratch_path(spark, "word-counts")
    )
    counts_table.build(works, stop_words, counted_through)
    previous_counts = counts_table.read()
    counts_table.refresh(works, stop_words)
    return diff_word_counts(previous_counts, counts_table.read())


def word_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a positional inverted index of the current abstracts so that requests can avoid a full scan."""
    index = build_word_index(
        read_table(spark, data_dir, "stored_works"),
        output or new_scratch_path(spark, "word-index"),
    )
    return index.read().select(
        "word",
        "doi",
        F.size("positions").alias("n_occurrences"),
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    )


def indexed_phrase_search(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = "climate change",
    output: str | None = None
) -> DataFrame:
    """Search the word index for current works that mention a phrase, building it only if missing from `output`."""
    index = get_word_index_table(spark, output or new_scratch_path(spark, "word-index"))
    if not index.exists():
        word_index(spark, data_dir, output=index.path)
    return search_index(index, keyword)


def keyword_word_cloud(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = YEAR_END
) -> DataFrame:
    """Return the word cloud for works matching a keyword and date range."""
    works, stop_words = _read_corpus(spark, data_dir)
    return clouds.keyword_cloud(works, keyword, start, end, stop_words)


def word_cloud_by_year(
    spark: SparkSession, data_dir: str, *, k: int = CLOUD_SIZE
) -> DataFrame:
    """Return one word cloud per creation year."""
    return clouds.clouds_by_year(*_read_corpus(spark, data_dir), k)


def rising_words(
    spark: SparkSession, data_dir: str, *, year: int = 2023, k: int = CLOUD_SIZE
) -> DataFrame:
    """Return the words with the largest year-over-year growth in usage for `year`."""
    return vocabulary.rising_words(*_read_corpus(spark, data_dir), year, k)


def phrase_cloud(
    spark: SparkSession, data_dir: str, *, k: int = CLOUD_SIZE
) -> DataFrame:
    """Return the most frequent bigrams as keyword candidates."""
    return clouds.phrase_cloud(*_read_corpus(spark, data_dir), k)


def cloud_word_pairs(
    spark: SparkSession, data_dir: str, *, k: int = CLOUD_SIZE
) -> DataFrame:
    """Identify word cloud terms that co-occur in works more often than expected by chance."""
    return vocabulary.word_pairs(*_read_corpus(spark, data_dir), k)


def stop_word_candidates(
    spark: SparkSession, data_dir: str, *, min_percent: int = 5
) -> DataFrame:
    """Find words with high document frequency that clutter the word cloud but are not in the stop word list."""
    return vocabulary.find_stop_word_candidates(
        *_read_corpus(spark, data_dir), min_percent
    )
