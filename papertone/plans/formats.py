"""Standalone queries for each reader and writer. Writer queries read back and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.operators.normalize import normalize_backfill, normalize_dump
from papertone.sources import csv_files, dumps, mixed_folder, store
from papertone.sources.data_folder import read_spread, read_table, table_path
from papertone.storage.scratch import new_scratch_path


def read_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the items of all readable dump files without normalizing them, serializing array columns as JSON."""
    items = dumps.dump_items(
        dumps.parse_dump_files(read_table(spark, data_dir, "dump_files"))
    )
    array_cols = {
        "title": "title",
        "author": "author",
        "date_parts": "created.date_parts",
    }
    json_cols = (
        F.to_json(column, {"ignoreNullFields": "false"}).alias(name)
        for name, column in array_cols.items()
    )
    return items.select(
        "source_file", "item_no", "doi", "abstract", "created.date_time", *json_cols
    )


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store the same way the analytical queries do."""
    return store.read_store(spark, table_path(data_dir, "stored_works"))


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the store's Parquet rows and the daily CSV records into one typed DataFrame without writing it."""
    records = csv_files.parse_csv_bodies(read_table(spark, data_dir, "csv_batches"))
    return mixed_folder.union_formats(
        read_table(spark, data_dir, "stored_works"), records
    )


def write_parquet_per_source(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the dump's works with one Parquet output per source file."""
    output = output or new_scratch_path(spark, "dump")
    items = dumps.dump_items(
        dumps.parse_dump_files(read_spread(spark, data_dir, "dump_files"))
    )
    dumps.write_parquet_per_source(normalize_dump(items), output)
    return dumps.read_parquet_per_source(spark, output).drop("load_no")


def append_parquet(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append two batches to one store: the stored works, then the landed records normalized with the backfill rules."""
    output = output or new_scratch_path(spark, "store")
    store.append_parquet(read_table(spark, data_dir, "stored_works"), output)
    landed_works = normalize_backfill(read_table(spark, data_dir, "landed_records"))
    store.append_parquet(
        landed_works.withColumn("source_file", landed_works.feed), output
    )
    return store.read_store(spark, output)


def append_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the stored works as headerless CSV."""
    output = output or new_scratch_path(spark, "csv")
    csv_files.append_csv(
        read_spread(spark, data_dir, "stored_works").drop("update_date"), output
    )
    return mixed_folder.normalize_work_columns(csv_files.read_csv_folder(spark, output))
