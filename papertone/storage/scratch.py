"""Scratch space on storage shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from papertone.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="papertone-")


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_root()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """The path of an unused folder below `spark.checkpoint.dir`."""
    return f"{_shared_root(spark)}/papertone/{purpose}-{uuid4().hex}"


def staged(rows: DataFrame) -> DataFrame:
    """Materialize the rows to a temporary Parquet table and read them back.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from column pruning
    and accurate size statistics. The table is deleted on application exit.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "staged")
    files.make_temporary_folder(spark, folder)
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the rows for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
