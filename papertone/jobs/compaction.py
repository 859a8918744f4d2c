"""Compaction of the store's many small batches into one typed table partitioned by creation month."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone import schemas
from papertone.functions.columns import has_doi, total
from papertone.functions.dates import format_month
from papertone.operators.filters import parse_creation_date
from papertone.session import batched_listing, run_concurrently
from papertone.sources.mixed_folder import MixedFolder
from papertone.sources.store import scan_folder
from papertone.storage.scratch import staged
from papertone.storage.tables import VersionedTable

UNKNOWN_MONTH = "unknown"
CONTROL_TOTALS = ("n_rows", "abstract_chars", "checksum")


class ControlTotalsMismatchError(RuntimeError):
    """Raised when the compacted table's control totals do not match the input's."""


def _control_total_exprs() -> list[Column]:
    row_hash = F.hash(*schemas.WORK_COLUMNS, "update_date", "source_file").cast(
        "decimal(10, 0)"
    )
    totals = (F.count("*"), total(F.length("abstract")), total(row_hash))
    return [expr.alias(name) for name, expr in zip(CONTROL_TOTALS, totals)]


def _monthly_totals(compacted: DataFrame) -> DataFrame:
    return compacted.groupBy("creation_month").agg(
        *_control_total_exprs(),
        F.count_distinct(F.when(has_doi(), F.col("doi"))).alias("n_dois"),
        F.count_distinct("source_file").alias("n_batches"),
        F.min("creation_date").alias("first_day"),
        F.max("creation_date").alias("last_day"),
    )


def compact_store(
    works: DataFrame, path: str, source: MixedFolder | None = None
) -> DataFrame:
    """Rewrite all rows partitioned by creation month, and return monthly totals from the written data.

    Rebalancing writes one file for each small month and spreads months skewed by bulk registrations over many
    tasks. The new version is committed only if its control totals match the input's, and is readable with
    `read_store`. For in-place compaction, pass the `MixedFolder` that read the rows from `path` as `source`.
    """
    spark = works.sparkSession
    month = F.coalesce(format_month(F.col("creation_date")), F.lit(UNKNOWN_MONTH))
    typed_df = parse_creation_date(works).withColumn("creation_month", month)
    rebalanced_df = typed_df.hint("rebalance", "creation_month").sortWithinPartitions(
        "creation_month", "creation_date"
    )
    table = VersionedTable(spark, path, f"{schemas.TYPED_STORE}, creation_month string")
    with table.next_version() as pending_version, batched_listing(spark):
        write = partial(
            rebalanced_df.write.partitionBy("creation_month").parquet,
            pending_version.folder,
        )
        _, expected = run_concurrently(
            spark, write, typed_df.agg(*_control_total_exprs()).first
        )
        monthly_df = staged(_monthly_totals(table.read(pending_version)))
        actual = monthly_df.agg(
            *(total(name).alias(name) for name in CONTROL_TOTALS)
        ).first()
        if actual != expected:
            raise ControlTotalsMismatchError(
                f"wrote {actual}, but the input has {expected}"
            )
        if source:
            source.note_absorbed(pending_version)
    return monthly_df.select(
        "creation_month",
        "n_rows",
        "n_dois",
        "n_batches",
        "abstract_chars",
        "first_day",
        "last_day",
    )


def compact_folder(
    spark: SparkSession, store: str, output: str, quarantine: str | None = None
) -> DataFrame:
    """Compact a store into another folder or in place. If in place, readers then skip the compacted source files."""
    folder = MixedFolder(spark, store)
    return compact_store(
        scan_folder(folder, quarantine),
        output,
        folder if folder.is_at(output) else None,
    )
