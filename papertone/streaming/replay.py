"""Replay static tables through a streaming job to backfill its state and output from historical data."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from papertone import schemas
from papertone.session import SHUFFLE_PARTITIONS, get_shuffle_parallelism, settings
from papertone.sources.csv_files import write_csv_bodies
from papertone.sources.data_folder import read_table, table_path
from papertone.storage import files
from papertone.storage.commits import FileLayout, append_idempotent
from papertone.streaming.batches import MAX_BATCH_BYTES, read_folder_stream

# Maximum historical input per state partition. A stream's state partition count cannot change after its first run.
BYTES_PER_STATE_PARTITION = 8 << 30


def write_replay_files(table: DataFrame, folder: str, batches: int) -> None:
    """Idempotently copy a table's rows to a folder, split into enough files for `batches` micro-batches."""
    records_per_file = ceil(
        table.count() / (batches * max(2, table.rdd.getNumPartitions()))
    )
    layout = FileLayout(
        lambda df, path: df.write.option("maxRecordsPerFile", records_per_file).parquet(
            path
        )
    )
    append_idempotent(table, folder, "pieces", layout)


def prepare_shared_folder(
    spark: SparkSession, data_dir: str, folder: str, batches: int = 1
) -> None:
    """Idempotently write the stored works and CSV files from `data_dir` to the feeds' shared folder."""
    write_replay_files(read_table(spark, data_dir, "stored_works"), folder, batches)
    write_csv_bodies(read_table(spark, data_dir, "csv_batches"), folder, "earlier")


@dataclass
class Replay:
    """A replay in at least `batches` micro-batches. Batch and state partition counts scale with the input size."""

    spark: SparkSession
    landing: str
    batches: int = 3
    n_bytes: int = 0

    def files_per_batch(self, folder: str, pattern: str) -> int:
        """Return the number of files matching `pattern` to read per micro-batch."""
        folder_bytes = files.size(self.spark, folder)
        self.n_bytes = max(self.n_bytes, folder_bytes)
        n_batches = max(self.batches, ceil(folder_bytes / MAX_BATCH_BYTES))
        return max(ceil(files.count(self.spark, folder, pattern) / n_batches), 1)

    def table(self, data_dir: str, name: str) -> DataFrame:
        """Read a table's rows, unchanged, as a streaming DataFrame.

        The file source reads whole files, so a table with too few is split into smaller files under `landing`.
        The split happens only once, so a restart reads the same files. Other tables are read in place.
        """
        folder = table_path(data_dir, name)
        split_folder = f"{self.landing}/{name}"
        if (
            files.exists(self.spark, split_folder)
            or files.count(self.spark, folder, "*.parquet") < self.batches
        ):
            write_replay_files(
                read_table(self.spark, data_dir, name),
                folder := split_folder,
                self.batches,
            )
        return read_folder_stream(
            self.spark,
            folder,
            schemas.TABLES[name],
            self.files_per_batch(folder, "*.parquet"),
        )

    def start(
        self, start: Callable[..., StreamingQuery], *arguments: object
    ) -> StreamingQuery:
        """Start a streaming job with the given arguments to process all available data and then stop.

        Spark never coalesces small state partitions, so a small input gets at most one partition per core.
        """
        n_partitions = max(
            get_shuffle_parallelism(self.spark),
            ceil(self.n_bytes / BYTES_PER_STATE_PARTITION),
        )
        with settings(self.spark, {SHUFFLE_PARTITIONS: n_partitions}):
            return start(*arguments, every=None)

    def run(self, start: Callable[..., StreamingQuery], *arguments: object) -> None:
        """Start a streaming job and block until it terminates."""
        self.start(start, *arguments).awaitTermination()
