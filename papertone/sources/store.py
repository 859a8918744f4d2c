"""The works store: an append-only folder of Parquet files with one row per ingested version of a work."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from papertone import schemas
from papertone.functions.dates import format_month
from papertone.operators.versions import current_works
from papertone.sources.csv_files import is_from_load
from papertone.sources.mixed_folder import (
    MixedFolder,
    report_malformed,
    filter_valid_csv_records,
    with_text_dates,
)
from papertone.storage.commits import append_idempotent


def scan_folder(folder: MixedFolder, quarantine: str | None = None) -> DataFrame:
    """Read each row of a folder exactly once, across all of its file layouts.

    If the folder has files outside a compacted or imported copy, `creation_date` stays a string so that date
    predicates are pushed down to their Parquet scan. Those rows also get a `creation_month` if the copy has one,
    which preserves partition pruning on the copy.
    """
    if folder.copy and not folder.unabsorbed_files:
        return folder.copied_rows()
    report_malformed(csv_records := folder.csv_records(), quarantine)
    works = folder.parquet_rows().unionByName(filter_valid_csv_records(csv_records))
    if not folder.copy:
        return works
    copy_df = with_text_dates(folder.copied_rows())
    return copy_df.union(
        works.withColumn("creation_month", format_month(F.col("creation_date"))).select(
            *copy_df.columns
        )
    )


def read_store(
    spark: SparkSession,
    path: str,
    latest_only: bool = False,
    quarantine: str | None = None,
    own_load: str | None = None,
) -> DataFrame:
    """Read the works in a folder. With `latest_only`, keep only the latest version of each DOI.

    The folder can contain any mix of appended Parquet, daily feed CSV, the per-file outputs of a dump, and a
    compacted or imported copy. `creation_date` is a date only when reading a copy alone, and a string otherwise;
    the operators accept both types.
    Malformed CSV records are written to `quarantine` if it is set; otherwise their count is logged as a warning.
    `own_load` names a load that the caller has just written with `append_csv`. All its records have five fields, so
    its files are skipped in the extra pass that checks for malformed records.
    """
    folder = MixedFolder(spark, path)
    if folder.is_plain():
        works = (
            spark.read.schema(schemas.STORE)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
    elif folder.has_copy_folders:
        works = scan_folder(folder, quarantine)
    else:
        parquet_rows, csv_records = folder.by_format()
        report_malformed(
            csv_records.where(~is_from_load(own_load)) if own_load else csv_records,
            quarantine,
        )
        works = parquet_rows.unionByName(filter_valid_csv_records(csv_records))
    return current_works(works) if latest_only else works


def read_store_with_origin(spark: SparkSession, path: str) -> DataFrame:
    """Read a store with its provenance columns: the feed, harvest, response and position of each row."""
    return spark.read.schema(schemas.STORE_WITH_ORIGIN).parquet(path)


def sample_store(
    spark: SparkSession, path: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Return a Bernoulli sample of a Parquet store, keeping each row with probability `fraction`.

    Sampling hashes each row's file name and row index, so exact duplicates are sampled independently and the same
    files produce the same sample regardless of cluster size.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, but is {fraction}")
    row_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index", "doi"), 11
    )
    return read_store(spark, path).where(row_hash < int(fraction * 2**53))


def append_parquet(works: DataFrame, path: str, load: str | None = None) -> int:
    """Append works to a store, idempotently per load, and return the number written. Works are not deduplicated.

    Files are sorted by creation date so that date filters can skip most Parquet pages. Partitioning by month is
    left to compaction, because doing it here would turn each small load into hundreds of files.
    """
    columns = [
        (F.col(field.name) if field.name in works.columns else F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schemas.STORE_WITH_ORIGIN)
    ]
    return append_idempotent(
        works.select(*columns).sortWithinPartitions("creation_date"), path, load
    )
