"""Read the dump feed, a directory of `{"items": [...]}` JSON files, and write one Parquet output per file."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone import schemas
from papertone.operators.filters import parse_creation_date
from papertone.session import batched_listing
from papertone.sources.json_bodies import explode_items, with_document
from papertone.storage.files import names, qualify_path
from papertone.storage.partitions import replace_partitions, coalesce_small_files
from papertone.storage.quarantine import WHOLE_RECORD_ITEM_NO
from papertone.storage.task_files import is_file, open_file

SUFFIX = ".json"
OUTPUT_SCHEMA = f"source_file string, load_no int, {schemas.WORK_AS_TEXT}"


def _read_files_with_arrow(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch["file_name"].to_pylist()):
        if is_file(f"{folder}/{name}"):
            with open_file(f"{folder}/{name}") as file:
                yield pa.record_batch({"file_name": [name], "content": [file.read()]})


def read_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's JSON files as `file_name` (the relative path) and `body` (null if not valid UTF-8)."""
    binary_files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
        .load(folder)
    )
    root = qualify_path(spark, folder)
    scanned = binary_files.select(
        F.substr("path", F.lit(len(root) + 2)).alias("file_name"), "content"
    )
    # Spark skips empty files and names starting with '_' or '.', so read those directly on the executors.
    all_files = spark.createDataFrame(
        pa.table(
            {"file_name": pa.array(names(spark, folder, f"*{SUFFIX}"), pa.string())}
        )
    )
    skipped_files = all_files.join(
        scanned.select("file_name"), "file_name", "left_anti"
    )
    repartitioned = skipped_files.repartition(spark.sparkContext.defaultParallelism)
    contents = scanned.union(
        repartitioned.mapInArrow(
            partial(_read_files_with_arrow, folder=root), scanned.schema
        )
    )
    return contents.select(
        "file_name", F.try_validate_utf8(F.col("content").cast("string")).alias("body")
    )


def parse_dump_files(files: DataFrame, item_schema: str = schemas.ITEM) -> DataFrame:
    """Parse dump files from `(file_name, body)` rows, skipping other extensions and subdirectories.

    Adds `source_file` (the name without its extension), `items`, and `failure` ('bad_json', 'no_items' or null).
    """
    file_name = F.col("file_name")
    dumps = files.where(file_name.endswith(SUFFIX) & ~file_name.contains("/"))
    items = F.col("document.items")
    return with_document(dumps, F.col("body"), f"items: array<{item_schema}>").select(
        "file_name",
        F.left(file_name, F.length(file_name) - len(SUFFIX)).alias("source_file"),
        F.when(~F.col("is_json"), "bad_json")
        .when(items.isNull(), "no_items")
        .alias("failure"),
        items,
        "body",
    )


def dump_items(parsed_files: DataFrame) -> DataFrame:
    """Explode successfully parsed files into one record per item, keeping `source_file`."""
    return explode_items(parsed_files, "source_file")


def dump_rejects(parsed_files: DataFrame) -> DataFrame:
    """Return the files that failed to parse, in the quarantine schema."""
    return parsed_files.where(F.col("failure").isNotNull()).select(
        F.lit("dump").alias("feed"),
        F.col("file_name").alias("origin"),
        F.lit(WHOLE_RECORD_ITEM_NO).alias("item_no"),
        F.col("failure").alias("reason"),
        F.col("body").alias("content"),
    )


def read_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid dump files in a directory as one parsed record per item."""
    return dump_items(parse_dump_files(read_dump_files(spark, folder)))


def _output_name(source_file: Column) -> Column:
    """Return the file name if it is portable across file systems, otherwise a sanitized name with a hash suffix."""
    sanitized = F.left(F.regexp_replace(source_file, "[^A-Za-z0-9]+", "_"), F.lit(80))
    is_portable = source_file.rlike(r"\A[ -~]{1,80}\z")
    return F.when(is_portable, source_file).otherwise(
        F.concat_ws("-", sanitized, F.sha2(source_file, 256))
    )


def write_parquet_per_source(works: DataFrame, path: str) -> None:
    """Write one partition per `source_file`, named after it, overwriting only those partitions.

    No shuffle is needed because a file's works are already colocated in the task that parsed it. A row with a null
    doi is a placeholder for a file with no items: it overwrites the previous output and is filtered out on read.
    The date is written as a string to match the store schema, so the outputs can be part of a store.
    """
    output_df = works.withColumn("file", _output_name(F.col("source_file")))
    replace_partitions(
        output_df.withColumn("creation_date", F.col("creation_date").cast("string")),
        path,
        "file",
    )


def is_per_file_output() -> Column:
    """Return a predicate matching rows read from a per-file output partition."""
    return F.col("_metadata.file_path").rlike("/file=[^/]*/[^/]*$")


def read_parquet_per_source(spark: SparkSession, path: str) -> DataFrame:
    """Read the works from all per-file output partitions."""
    with batched_listing(spark):
        outputs = (
            spark.read.schema(OUTPUT_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
    return parse_creation_date(
        coalesce_small_files(
            outputs.where(is_per_file_output() & F.col("doi").isNotNull())
        )
    )
