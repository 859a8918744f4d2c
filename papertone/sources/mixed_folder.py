"""Read the mixed-format directory shared by all feeds.

It can contain appended Parquet files, the dump's per-file outputs, the daily feed's CSV files, and a typed
snapshot published by compaction or an import. Each is read with its own schema.
"""

import logging
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from papertone import schemas
from papertone.functions.columns import source_file_name, null_to_empty
from papertone.functions.dates import to_date_strict
from papertone.session import batched_listing, run_concurrently
from papertone.sources.csv_files import csv_records
from papertone.sources.dumps import is_per_file_output
from papertone.storage import files
from papertone.storage.partitions import coalesce_small_files
from papertone.storage.quarantine import WHOLE_RECORD_ITEM_NO, Quarantine
from papertone.storage.tables import Version, VersionedTable

logger = logging.getLogger(__name__)

MIXED_WORKS_SCHEMA = (
    f"file_format string, source_file string, update_date date, {schemas.WORK}"
)

# Manifest stored with a snapshot. It lists the files compacted into the snapshot, which readers must skip.
COMPACTED_FILES_PATH = "_absorbed/files"


def parquet_rows(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read works from the Parquet files at or under the paths. A null `source_file` defaults to the file name."""
    reader = reader.schema(schemas.STORE).options(
        pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    works = reader.load(path, "parquet").where(
        F.col("doi").isNotNull() | ~is_per_file_output()
    )
    return works.withColumn(
        "source_file", F.coalesce("source_file", source_file_name())
    )


def filter_valid_csv_records(records: DataFrame) -> DataFrame:
    """Return the store columns of CSV records with exactly five fields. Null text becomes '', as in a snapshot."""
    text_cols = {name: null_to_empty(name) for name in schemas.TEXT_COLUMNS}
    return (
        records.where(F.col("malformed").isNull())
        .withColumns(text_cols)
        .select(*schemas.STORE_COLUMNS)
    )


def csv_rejects(records: DataFrame) -> DataFrame:
    """Return the CSV records that do not have exactly five fields, in the quarantine schema."""
    return records.where(F.col("malformed").isNotNull()).select(
        F.lit("daily").alias("feed"),
        F.col("source_file").alias("origin"),
        F.lit(WHOLE_RECORD_ITEM_NO).alias("item_no"),
        F.lit("wrong_field_count").alias("reason"),
        F.col("malformed").alias("content"),
    )


@dataclass
class MixedFolder:
    """A view of a mixed-format directory. The file listing and snapshot version are cached on first access."""

    spark: SparkSession
    path: str

    @cached_property
    def copy(self) -> Version | None:
        """The current typed snapshot, if there is one."""
        return next(VersionedTable(self.spark, self.path).history(), None)

    def is_at(self, path: str) -> bool:
        """Return whether `path` resolves to this directory."""
        return files.qualify_path(self.spark, path) == files.qualify_path(
            self.spark, self.path
        )

    def is_plain(self) -> bool:
        """Return whether the path is an appended Parquet file or a directory containing only such files."""
        return files.count(self.spark, self.path, "[!_.]*") == files.count(
            self.spark, self.path, "[!_.]*.parquet"
        )

    @cached_property
    def has_copy_folders(self) -> bool:
        """Whether any snapshot directory exists, published or not. If none does, readers have no files to skip."""
        return files.count(self.spark, self.path, "v[0-9]*-*") > 0

    @cached_property
    def _loose_files(self) -> list[str]:
        """Relative paths of all data files outside the snapshot directories."""
        reader = self.spark.read.options(
            pathGlobFilter="*.{parquet,csv}", recursiveFileLookup=True
        )
        with batched_listing(self.spark):
            paths = reader.load(self.path, "binaryFile").select("path")
        relative_paths = paths.select(
            F.substr(
                "path", F.lit(len(files.qualify_path(self.spark, self.path)) + 2)
            ).alias("file")
        )
        return (
            relative_paths.where(~F.col("file").rlike(r"^v\d+-[^/]*/"))
            .toArrow()["file"]
            .to_pylist()
        )

    @cached_property
    def unabsorbed_files(self) -> list[str]:
        """Glob-escaped paths of the data files not yet compacted into the snapshot."""
        compacted = []
        if self.copy and files.exists(
            self.spark, manifest_path := f"{self.copy.folder}/{COMPACTED_FILES_PATH}"
        ):
            compacted = (
                self.spark.read.schema("file string")
                .parquet(manifest_path)
                .toArrow()["file"]
                .to_pylist()
            )
        return [
            files.escape_glob(f"{self.path}/{name}")
            for name in sorted(set(self._loose_files) - set(compacted))
        ]

    def note_absorbed(self, draft: Version) -> None:
        """Write a manifest marking all listed data files as compacted into a snapshot about to be published here."""
        manifest = pa.table({"file": pa.array(self._loose_files, pa.string())})
        self.spark.createDataFrame(manifest).write.parquet(
            f"{draft.folder}/{COMPACTED_FILES_PATH}"
        )

    def copied_rows(self) -> DataFrame:
        """Read the snapshot. If it is partitioned by month, Spark adds the `creation_month` partition column."""
        return VersionedTable(self.spark, self.path, schemas.TYPED_STORE).read(
            self.copy
        )

    def parquet_rows(self) -> DataFrame:
        """Read the Parquet files not yet compacted into the snapshot."""
        with batched_listing(self.spark):
            df = parquet_rows(
                self.spark.read,
                [path for path in self.unabsorbed_files if path.endswith(".parquet")],
            )
        return coalesce_small_files(df)

    def csv_records(self) -> DataFrame:
        """Read the CSV files not yet compacted into the snapshot, including malformed records."""
        with batched_listing(self.spark):
            return csv_records(
                self.spark.read,
                [path for path in self.unabsorbed_files if path.endswith(".csv")],
            )

    def by_format(self) -> tuple[DataFrame, DataFrame]:
        """Return all Parquet rows (including the snapshot) and all CSV records as separate DataFrames.

        If no files need skipping, the directory is scanned directly, avoiding a per-file status check on the driver.
        """
        if not self.has_copy_folders:
            scans = (
                partial(scan, self.spark.read, files.escape_glob(self.path))
                for scan in (parquet_rows, csv_records)
            )
            with batched_listing(self.spark):
                parquet_df, csv_df = run_concurrently(self.spark, *scans)
            return coalesce_small_files(parquet_df), csv_df
        parquet_df = self.parquet_rows()
        if self.copy:
            parquet_df = parquet_df.unionByName(
                with_text_dates(self.copied_rows()).select(*schemas.STORE_COLUMNS)
            )
        return parquet_df, self.csv_records()


def with_text_dates(works: DataFrame) -> DataFrame:
    """Cast `creation_date` to a string to match the schema of appended files."""
    return works.withColumn("creation_date", F.col("creation_date").cast("string"))


def report_malformed(records: DataFrame, quarantine: str | None) -> None:
    """Quarantine malformed CSV records, or log a warning with their count if no quarantine path is given."""
    if quarantine:
        Quarantine(records.sparkSession, quarantine).add(csv_rejects(records))
    elif n_malformed := csv_rejects(records).count():
        logger.warning(
            "%d CSV records do not have five fields and are left out", n_malformed
        )


def normalize_work_columns(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select `keep_cols` and the five work columns, replacing null text with '' and parsing `creation_date`."""
    text_cols = (null_to_empty(name).alias(name) for name in schemas.TEXT_COLUMNS)
    return df.select(
        *keep_cols,
        *text_cols,
        to_date_strict(F.col("creation_date")).alias("creation_date"),
    )


def union_formats(parquet_df: DataFrame, records: DataFrame) -> DataFrame:
    """Union Parquet rows and well-formed CSV records into one typed DataFrame, without deduplicating."""

    def normalize_with_format(works: DataFrame, file_format: str) -> DataFrame:
        works = works.withColumn("file_format", F.lit(file_format))
        return normalize_work_columns(
            works, "file_format", "source_file", "update_date"
        )

    return normalize_with_format(parquet_df, "parquet").unionByName(
        normalize_with_format(filter_valid_csv_records(records), "csv")
    )


def union_feeds(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read a mixed-format directory as one typed works table and report malformed CSV records."""
    parquet_df, csv_df = MixedFolder(spark, path).by_format()
    report_malformed(csv_df, quarantine)
    return union_formats(parquet_df, csv_df)
