"""Reads and writes for Parquet tables with a large number of small partitions.

Spark's writer spends far longer opening a small file than writing it, especially on a mounted file system, where
Hadoop without its native library forks a process for every file and folder it creates. The driver then moves the
folders into place sequentially. On mounted file systems, tasks therefore write and commit new partitions directly.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from papertone.storage import files
from papertone.storage.commits import generate_write_name
from papertone.storage.scratch import staged

MOUNTED = "file:"

# Spark counts every file as at least 4 MB, so this many small-file splits hold as much data as one regular split.
SMALL_FILE_BYTES = 256 << 10
SMALL_SPLITS_PER_TASK = 16


def _partition_folder_name(column: str, value: str | None) -> str:
    """Return Spark's partition folder name for a printable ASCII value."""
    return f"{column}={quote(value or '__HIVE_DEFAULT_PARTITION__', safe=' !$&()+,;<>@`|}')}"


def _split_batches_by_value(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """Split batches wherever the `value` column changes, yielding (value, slice) pairs."""
    for batch in batches:
        runs = pc.run_end_encode(batch["value"])
        run_ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield value, batch.slice(start, end - start)


def _build_result_batch(
    values: pa.Array, rows: pa.Array, draft: str | None = None
) -> pa.RecordBatch:
    """Build a batch holding either rows or a staged file path. They share a schema, since a task can emit both."""
    staged_paths = pa.repeat(pa.scalar(draft, values.type), len(values))
    return pa.record_batch({"value": values, "row": rows, "draft": staged_paths})


def _stage_new_partitions(
    batches: Iterator[pa.RecordBatch], table: str, column: str, drafts: str
) -> Iterator[pa.RecordBatch]:
    """Stage a file for each new partition and yield its path as `draft`. Rows of existing partitions pass through."""
    attempt_folder = Path(drafts, generate_write_name())
    attempt_folder.mkdir()
    for value, runs in groupby(_split_batches_by_value(batches), itemgetter(0)):
        slices = map(itemgetter(1), runs)
        if Path(table, _partition_folder_name(column, value)).exists():
            yield from (
                _build_result_batch(batch["value"], batch["row"]) for batch in slices
            )
            continue
        first_batch = next(slices)
        staged_path = f"{attempt_folder}/part-{generate_write_name()}"
        schema = pa.schema(list(first_batch["row"].type))
        with pa.OSFile(staged_path, "wb") as file, pq.ParquetWriter(
            file, schema, store_schema=False
        ) as writer:
            writer.write_batch(pa.RecordBatch.from_struct_array(first_batch["row"]))
            for batch in slices:
                writer.write_batch(pa.RecordBatch.from_struct_array(batch["row"]))
        yield _build_result_batch(
            first_batch["value"][:1], pa.nulls(1, first_batch["row"].type), staged_path
        )


def _commit_staged_files(
    batches: Iterator[pa.RecordBatch], table: str, column: str
) -> Iterator[pa.RecordBatch]:
    """Move each staged file into its partition, skipping files already moved by an earlier task attempt."""
    for batch in batches:
        for value, staged_path in zip(
            batch["value"].to_pylist(), map(Path, batch["draft"].to_pylist())
        ):
            target = Path(
                table,
                _partition_folder_name(column, value),
                f"{staged_path.name}.parquet",
            )
            target.parent.mkdir(exist_ok=True)
            if not target.exists():
                staged_path.rename(target)
        yield batch


def _overwrite_partitions(rows: DataFrame, path: str, column: str) -> None:
    rows.write.partitionBy(column).option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite"
    )


def replace_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Overwrite only the partitions present in `rows`. The partition column must hold printable ASCII strings.

    There is no shuffle: each task writes one file per partition that it has rows for. No file becomes visible until
    all are written, and output from failed tasks never does. Spark's dynamic partition overwrite handles existing
    partitions, and all partitions on file systems that are not mounted.
    """
    spark = rows.sparkSession
    root = files.qualify_path(spark, path)
    if not root.startswith(MOUNTED):
        return _overwrite_partitions(rows, path, column)
    files.make_temporary_folder(
        spark, staging_folder := f"{root}/_drafts/{generate_write_name()}"
    )
    table_kwargs = {"table": root.removeprefix(MOUNTED), "column": column}
    keyed_df = rows.select(
        F.col(column).alias("value"), F.struct(*rows.drop(column).columns).alias("row")
    )
    schema = StructType(keyed_df.schema.toNullable().fields).add("draft", "string")
    stage_partitions = partial(
        _stage_new_partitions,
        drafts=staging_folder.removeprefix(MOUNTED),
        **table_kwargs,
    )
    results = staged(
        keyed_df.sortWithinPartitions("value").mapInArrow(stage_partitions, schema)
    )
    _overwrite_partitions(
        results.where(F.col("draft").isNull()).select(
            "row.*", F.col("value").alias(column)
        ),
        path,
        column,
    )
    manifest = results.where(F.col("draft").isNotNull()).select("value", "draft")
    manifest.mapInArrow(
        partial(_commit_staged_files, **table_kwargs), manifest.schema
    ).write.format("noop").mode("append").save()


def coalesce_small_files(scan: DataFrame) -> DataFrame:
    """Coalesce a file scan so that each task reads many small files. Larger files keep their own splits."""
    is_small = F.col("_metadata.file_size") < SMALL_FILE_BYTES
    small_file_scan = scan.where(is_small)
    n_splits = small_file_scan.rdd.getNumPartitions()
    n_tasks = max(
        2 * scan.sparkSession.sparkContext.defaultParallelism,
        ceil(n_splits / SMALL_SPLITS_PER_TASK),
    )
    return (
        scan
        if n_splits <= n_tasks
        else scan.where(~is_small).union(small_file_scan.coalesce(n_tasks))
    )
