"""Tables optimized for lookup by word, so that keyword requests avoid a full scan of the texts."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.functions.columns import total
from papertone.functions.dates import DateLike, parse_date_range
from papertone.functions.text import tokenize_keyword
from papertone.operators.breakdowns import sentiment_by_word
from papertone.operators.filters import filter_valid_dates
from papertone.operators.versions import latest_versions
from papertone.operators.vocabulary import word_positions
from papertone.session import get_shuffle_parallelism
from papertone.storage.tables import VersionedTable

# Several buckets per task balance the load across write tasks.
BUCKETS_PER_TASK = 4

# Approximate upper bound on source text per bucket, regardless of the number of cores.
TEXT_BYTES_PER_BUCKET = 1 << 30


def _hash_bucket(word: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(n_buckets)).cast("int")


def _estimate_bucket_count(works: DataFrame) -> int:
    text_bytes = works.agg(total(F.octet_length("abstract"))).first()[0]
    return max(
        text_bytes // TEXT_BYTES_PER_BUCKET + 1,
        BUCKETS_PER_TASK * get_shuffle_parallelism(works.sparkSession),
    )


@dataclass(frozen=True)
class BucketedWordTable:
    """A table partitioned by the hash bucket of `word`, with files sorted by word.

    A lookup reads one partition and skips most of its Parquet pages. Each version is tagged with its bucket count.
    """

    spark: SparkSession
    path: str
    schema: str

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, f"{self.schema}, bucket int")

    def exists(self) -> bool:
        """Return whether the table has been published."""
        return self._table.latest_tag() is not None

    def publish(self, df: DataFrame, n_buckets: int) -> None:
        """Replace the table. Rebalancing splits a bucket skewed by a very common word across many tasks."""
        bucketed = df.withColumn("bucket", _hash_bucket(F.col("word"), n_buckets)).hint(
            "rebalance", "bucket"
        )
        with self._table.next_version(str(n_buckets)) as version:
            bucketed.sortWithinPartitions("bucket", "word").write.partitionBy(
                "bucket"
            ).parquet(version.folder)

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._table.read().drop("bucket")

    def lookup(self, word: str) -> DataFrame:
        """Return the rows for one word."""
        version = self._table.current()
        in_bucket = F.col("bucket") == _hash_bucket(F.lit(word), int(version.tag))
        return (
            self._table.read(version)
            .where(in_bucket & (F.col("word") == word))
            .drop("bucket")
        )


def get_word_index_table(spark: SparkSession, path: str) -> BucketedWordTable:
    """Return the inverted index that maps each word to its positions in the current abstracts."""
    return BucketedWordTable(
        spark, path, "word string, doi string, positions array<int>"
    )


def build_word_index(works: DataFrame, path: str) -> BucketedWordTable:
    """Index the abstract of each DOI's latest version."""
    index = get_word_index_table(works.sparkSession, path)
    index.publish(word_positions(latest_versions(works)), _estimate_bucket_count(works))
    return index


def search_index(index: BucketedWordTable, keyword: str) -> DataFrame:
    """Return the DOIs whose current abstract mentions a keyword, with `n_mentions`, using only the index."""

    def get_starts(offset: int, word: str) -> DataFrame:
        return index.lookup(word).select(
            "doi", F.transform("positions", lambda pos: pos - offset).alias("starts")
        )

    def intersect_starts(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = left.join(right.withColumnRenamed("starts", "more"), "doi")
        return joined.select("doi", F.array_intersect("starts", "more").alias("starts"))

    matches = reduce(
        intersect_starts,
        (
            get_starts(offset, word)
            for offset, word in enumerate(tokenize_keyword(keyword))
        ),
    )
    return matches.select("doi", F.size("starts").alias("n_mentions")).where(
        F.col("n_mentions") > 0
    )


def get_daily_sentiment_table(spark: SparkSession, path: str) -> BucketedWordTable:
    """Return the table of daily sentiment per word."""
    return BucketedWordTable(
        spark,
        path,
        "word string, creation_date date, n_works bigint, score_sum bigint, sentiment double",
    )


def build_daily_sentiment_table(
    works: DataFrame, lexicon: DataFrame, path: str
) -> BucketedWordTable:
    """Precompute every word's daily sentiment series, so that a single-word request becomes a lookup."""
    table = get_daily_sentiment_table(works.sparkSession, path)
    table.publish(
        sentiment_by_word(filter_valid_dates(works), lexicon, "creation_date"),
        _estimate_bucket_count(works),
    )
    return table


def look_up_series(
    sentiment_table: BucketedWordTable, keyword: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Return the daily sentiment series for a single-word keyword, using only the precomputed table."""
    word, *extra_words = tokenize_keyword(keyword)
    if extra_words:
        raise ValueError(
            f"only a keyword of one word can be looked up, but got {keyword!r}"
        )
    in_range = F.col("creation_date").between(*map(str, parse_date_range(start, end)))
    return (
        sentiment_table.lookup(word)
        .where(in_range)
        .select("creation_date", "n_works", "sentiment")
    )
