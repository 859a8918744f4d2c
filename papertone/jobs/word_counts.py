"""A materialized table of word counts over the current works, refreshed incrementally."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.functions.columns import has_doi, total
from papertone.functions.dates import DateLike, parse_date
from papertone.operators.clouds import word_frequencies
from papertone.operators.lookups import SkewedRows
from papertone.operators.tokens import explode_words, tokenize, exclude_words
from papertone.operators.versions import (
    current_works,
    latest_versions,
    candidate_versions,
)
from papertone.storage.scratch import staged
from papertone.storage.tables import VersionedTable

# Manifest saved with each version: the store parts it has processed, with their row counts.
COUNTED_PARTS_PATH = "_counted/parts"
PARTS_SCHEMA = "part string, n_rows bigint"


def _part_key() -> Column:
    """Hash file, batch and harvest date into a part key. Files are immutable, so new rows arrive only in new parts."""
    return F.md5(
        F.to_json(F.struct(F.input_file_name(), "source_file", "update_date"))
    ).alias("part")


def _count_rows_by_part(works: DataFrame) -> DataFrame:
    return staged(
        works.select(_part_key()).groupBy("part").agg(F.count("*").alias("n_rows"))
    )


def _filter_as_of(works: DataFrame, as_of_date: DateLike | None) -> DataFrame:
    if as_of_date is None:
        return works
    return works.where(
        F.col("update_date").isNull()
        | (F.col("update_date") <= str(parse_date(as_of_date)))
    )


@dataclass(frozen=True)
class WordCountTable:
    """Versioned word counts. Each version records the store parts it includes. The stop words must not change."""

    spark: SparkSession
    path: str

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, "word string, frequency bigint")

    def read(self) -> DataFrame:
        """Read the current word counts."""
        return self._table.read()

    def build(
        self, works: DataFrame, stop_words: DataFrame, through: DateLike | None = None
    ) -> None:
        """Count words in all works, or those harvested through a date. Dump rows are undated and always included."""
        snapshot = _filter_as_of(works, through)
        self._publish(
            word_frequencies(current_works(snapshot), stop_words),
            _count_rows_by_part(snapshot),
        )

    def refresh(
        self, works: DataFrame, stop_words: DataFrame, through: DateLike | None = None
    ) -> None:
        """Update the table incrementally. The result matches `build`, even with late or out-of-order rows.

        For each DOI with a new row, add the word counts of its latest version and subtract those of its previously
        counted version. Only those texts are tokenized. Words whose count drops to 0 are removed, and nothing is
        written without new rows. If processed parts are missing, e.g. after compaction, the table is fully rebuilt.
        """
        snapshot = _filter_as_of(works, through)
        processed_parts = self.spark.read.schema(PARTS_SCHEMA).parquet(
            f"{self._table.current().folder}/{COUNTED_PARTS_PATH}"
        )
        current_parts = _count_rows_by_part(snapshot)
        if not processed_parts.subtract(current_parts).isEmpty():
            self._publish(
                word_frequencies(current_works(snapshot), stop_words), current_parts
            )
        elif not current_parts.subtract(processed_parts).isEmpty():
            merged = (
                self.read()
                .unionByName(_compute_count_deltas(snapshot, processed_parts))
                .groupBy("word")
            )
            counts = merged.agg(F.sum("frequency").alias("frequency")).where(
                F.col("frequency") > 0
            )
            self._publish(exclude_words(counts, stop_words), current_parts)

    def _publish(self, counts: DataFrame, parts: DataFrame) -> None:
        with self._table.next_version() as version:
            counts.write.parquet(version.folder)
            parts.write.parquet(f"{version.folder}/{COUNTED_PARTS_PATH}")


def _compute_count_deltas(works: DataFrame, processed_parts: DataFrame) -> DataFrame:
    """Return `(word, frequency)` deltas: 1 for each occurrence the new rows add, and -1 for each they supersede."""
    flags = processed_parts.select("part", F.lit(True).alias("is_counted"))
    flagged = (
        SkewedRows(works.select("*", _part_key()), "part")
        .join(flags, "left")
        .drop("part")
    )
    new_rows = flagged.where(F.col("is_counted").isNull())
    affected = staged(candidate_versions(flagged, new_rows))
    added = (
        latest_versions(affected)
        .unionByName(new_rows.where(~has_doi()))
        .select("abstract", F.lit(1).alias("frequency"))
    )
    retracted = latest_versions(affected.where("is_counted")).select(
        "abstract", F.lit(-1)
    )
    return explode_words(tokenize(added.union(retracted)), "frequency")


def diff_word_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each word's count across two table versions, with the change type in `action`."""
    combined = before.withColumnRenamed("frequency", "frequency_before").unionByName(
        after, allowMissingColumns=True
    )
    old = F.col("frequency_before")
    new = F.col("frequency")
    action = (
        F.when(old == 0, "inserted")
        .when(new == 0, "deleted")
        .when(old == new, "kept")
        .otherwise("updated")
    )
    counts = combined.groupBy("word").agg(
        total(old).alias("frequency_before"), total(new).alias("frequency")
    )
    return counts.withColumn("action", action)
