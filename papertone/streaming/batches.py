"""Shared streaming helpers: file sources, query startup, and exactly-once micro-batch processing."""

import json
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from papertone.session import SHUFFLE_PARTITIONS, settings
from papertone.storage import files
from papertone.storage.tables import KeyedTable, VersionedTable

# Maximum total input size per micro-batch. A single file above the limit gets its own batch.
MAX_BATCH_BYTES = 64 << 30

# By default Spark ignores files that are over a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

# Maximum number of IDs a task tracks for deduplication. Any duplicates it misses are dropped after the shuffle.
MAX_SEEN_IDS = 1 << 20


def bounded_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for files of any age, limiting batches by file count if given, otherwise by bytes."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return spark.readStream.options(maxFileAge=MAX_FILE_AGE, **rate_limit)


def read_folder_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder's Parquet files in micro-batches of bounded size."""
    return bounded_reader(spark, files_per_batch).schema(schema).parquet(folder)


def _is_first_in_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    seen_ids = np.empty(0, np.int64)
    for batch in batches:
        ids, first_indices = np.unique(batch.to_numpy(), return_index=True)
        is_new = ~np.isin(ids, seen_ids, assume_unique=True)
        is_first = np.zeros(len(batch), bool)
        is_first[first_indices[is_new]] = True
        seen_ids = np.append(seen_ids, ids[is_new])[-MAX_SEEN_IDS:]
        yield pa.array(is_first)


def deduplicate_within_partitions(responses: DataFrame) -> DataFrame:
    """Drop recently seen duplicates of a single feed's responses within each task, to avoid skew in a later shuffle.

    Only the IDs are sent to Python, and no shuffle or streaming state is needed.
    """
    return responses.where(
        F.arrow_udf(_is_first_in_task, "boolean").asNondeterministic()("response_id")
    )


def deduplicate_stream(
    responses: DataFrame, key: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Deduplicate responses by key.

    There is no watermark, because duplicates can arrive weeks late. The state holds only the keys.
    """
    return responses.dropDuplicates(list(key))


def _validate_checkpoint_arguments(
    spark: SparkSession, checkpoint: str, arguments: Sequence[object]
) -> None:
    folder = f"{checkpoint}/arguments"
    digest = sha256(json.dumps(arguments, default=str).encode()).hexdigest()
    stored_digests = files.names(spark, folder, "*")
    if not stored_digests:
        files.touch(spark, f"{folder}/{digest}")
    elif digest not in stored_digests:
        raise ValueError(
            f"the stream at {checkpoint} was started with other arguments than {arguments}"
        )


def start_stream(
    stream: DataFrame,
    handle: Callable[[DataFrame, str], object],
    checkpoint: str,
    every: str | None,
    mode: str = "append",
    state_partitions: int | None = None,
    arguments: Sequence[object] = (),
) -> StreamingQuery:
    """Start a query that calls `handle` with each micro-batch and a batch name that is stable across retries.

    `every` is the trigger interval. If it is None, the query processes the available data and stops.
    Set `state_partitions` when the state stays small regardless of cluster size. `arguments` are the values that
    the state depends on: restarting with different ones would mix two results, so it raises ValueError.
    """
    _validate_checkpoint_arguments(stream.sparkSession, checkpoint, arguments)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle(batch, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    with settings(
        stream.sparkSession,
        {SHUFFLE_PARTITIONS: state_partitions} if state_partitions else {},
    ):
        return writer.trigger(**trigger).start()


def is_batch_committed(table: VersionedTable | KeyedTable, batch_name: str) -> bool:
    """Return whether the batch is the table's latest commit, as when it is replayed after a restart.

    Raises ValueError if another stream wrote the table, since a new checkpoint would double-count every row.
    """
    latest_tag = table.latest_tag()
    if latest_tag and latest_tag.rpartition("-")[0] != batch_name.rpartition("-")[0]:
        raise ValueError(
            f"the table at {table.path} belongs to a stream with another checkpoint"
        )
    return latest_tag == batch_name


def publish_once(table: VersionedTable, rows: DataFrame, batch_name: str) -> None:
    """Publish a batch's result, unless it was already committed before a restart."""
    if not is_batch_committed(table, batch_name):
        table.publish(rows, batch_name)
    else:
        # Force evaluation, because Spark only saves streaming state for batches that are computed.
        rows.write.format("noop").mode("append").save()
