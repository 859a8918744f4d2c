"""Stream from the shared folder where the feeds write Parquet and headerless CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from papertone.sources.csv_files import csv_records
from papertone.sources.mixed_folder import (
    MixedFolder,
    csv_rejects,
    parquet_rows,
    filter_valid_csv_records,
)
from papertone.storage.quarantine import Quarantine
from papertone.streaming.batches import bounded_reader, start_stream
from papertone.streaming.charts import SERIES_REFRESH_INTERVAL


def read_store_stream(
    spark: SparkSession,
    path: str,
    max_parquet_files: int | None = None,
    max_csv_files: int | None = None,
) -> DataFrame:
    """Read works from a folder's appended Parquet, per-file outputs and CSV files as a single stream.

    Micro-batches are limited by bytes, or by the given file counts. An overwritten per-file output is ingested as a
    new delivery. A folder with a compacted copy raises ValueError, since the stream would double-count its rows.
    """
    if MixedFolder(spark, path).copy:
        raise ValueError(
            f"{path} holds a compacted or imported copy, which a stream cannot follow"
        )
    csv_df = csv_records(bounded_reader(spark, max_csv_files), path)
    return parquet_rows(bounded_reader(spark, max_parquet_files), path).unionByName(
        filter_valid_csv_records(csv_df)
    )


def stream_csv_rejects(
    spark: SparkSession,
    path: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = SERIES_REFRESH_INTERVAL,
) -> StreamingQuery:
    """Quarantine the invalid CSV records that `read_store_stream` filters out, exactly once."""
    rejects_df = csv_rejects(csv_records(bounded_reader(spark), path))
    return start_stream(
        rejects_df, Quarantine(spark, quarantine).add, checkpoint, every
    )
