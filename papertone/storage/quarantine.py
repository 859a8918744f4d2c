"""Quarantine for rejected input, so that bad records neither fail a job nor get silently dropped."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.storage import files
from papertone.storage.commits import append_idempotent

REJECTS_SCHEMA = (
    "feed string, origin string, item_no int, reason string, content string"
)
INCOMPLETE_HARVESTS_SCHEMA = "feed string, harvest_id bigint, missing_page string"

# The item_no used when an entire file, response or row is rejected.
WHOLE_RECORD_ITEM_NO = 0


def as_rejects(
    df: DataFrame, feed: Column, origin: Column, reason: Column
) -> DataFrame:
    """Convert rows to the rejects schema, serializing each full row as JSON."""
    return df.select(
        feed.alias("feed"),
        origin.cast("string").alias("origin"),
        F.lit(WHOLE_RECORD_ITEM_NO).alias("item_no"),
        reason.alias("reason"),
        F.to_json(F.struct(*df.columns)).alias("content"),
    )


@dataclass(frozen=True)
class Quarantine:
    """A folder with two append-only tables: rejected records and incomplete harvests."""

    spark: SparkSession
    path: str

    def add(self, rejects: DataFrame, load: str | None = None) -> int:
        """Append rejected records and return the number written.

        A named load is appended only once. Without a name, records that are already quarantined are skipped, so
        reruns are still idempotent.
        """
        if load is None and files.exists(self.spark, f"{self.path}/rejects"):
            digest = F.sha2(F.to_json(F.struct(*rejects.columns)), 256)
            rejects = rejects.join(
                self.rejects().select(digest.alias("held")),
                digest == F.col("held"),
                "left_anti",
            )
        return append_idempotent(
            rejects.hint("rebalance"), f"{self.path}/rejects", load
        )

    def add_incomplete(self, harvests: DataFrame, load: str | None = None) -> int:
        """Record harvests that need to be refetched, idempotently per load, and return the number written."""
        return append_idempotent(harvests, f"{self.path}/incomplete", load)

    def rejects(self) -> DataFrame:
        """Read all rejected records, with their rejection reason and raw content."""
        return self.spark.read.schema(REJECTS_SCHEMA).parquet(f"{self.path}/rejects")

    def incomplete(self) -> DataFrame:
        """Read the incomplete harvests, with the cursor or offset of the missing page."""
        return self.spark.read.schema(INCOMPLETE_HARVESTS_SCHEMA).parquet(
            f"{self.path}/incomplete"
        )
