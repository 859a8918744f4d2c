"""Materialized table of the latest version of each DOI, so queries do not have to deduplicate."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone import schemas
from papertone.functions.columns import has_doi
from papertone.operators.filters import parse_creation_date
from papertone.operators.normalize import normalize_backfill
from papertone.operators.versions import CONTENT, latest_versions
from papertone.session import run_concurrently
from papertone.storage.quarantine import Quarantine, as_rejects
from papertone.storage.tables import KeyedTable

COLUMNS = ("doi", "action", "update_date", *CONTENT)


def get_current_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the DOI-keyed table. `action` records a row's origin: 'kept' from the store, 'inserted' or 'updated'."""
    return KeyedTable(
        spark, path, f"{schemas.WORK}, update_date date, action string", "doi"
    )


def build_current_table(works: DataFrame, path: str) -> None:
    """Fully rebuild the table from the store."""
    latest_df = parse_creation_date(
        latest_versions(works.select("doi", "update_date", *CONTENT))
    )
    get_current_table(works.sparkSession, path).replace(
        latest_df.withColumn("action", F.lit("kept"))
    )


def merge_backfill_records(
    records: DataFrame, path: str, quarantine: str, load: str | None = None
) -> None:
    """Upsert landed backfill records into the table, and quarantine those without a DOI.

    The latest record for each DOI is applied unless the existing row is newer. The comparison reads only two
    columns of the table, and only the upserted rows are written. Replaying records leaves work content unchanged.
    """
    spark = records.sparkSession
    table = get_current_table(spark, path)
    backfill_df = records.where(F.col("feed") == "backfill")
    latest_record = F.max(F.struct("update_date", "record_id", *CONTENT)).alias("last")
    changes_df = (
        normalize_backfill(backfill_df.where(has_doi()))
        .groupBy("doi")
        .agg(latest_record)
        .select("doi", "last.*")
    )
    existing_df = table.read().select(
        "doi", F.col("update_date").alias("held_date"), F.lit("updated").alias("action")
    )
    upserts_df = (
        changes_df.join(existing_df, "doi", "left")
        .where(
            F.col("held_date").isNull() | (F.col("update_date") >= F.col("held_date"))
        )
        .fillna("inserted", ["action"])
    )
    rejects_df = as_rejects(
        backfill_df.where(~has_doi()),
        F.col("feed"),
        F.col("record_id"),
        F.lit("missing_doi"),
    )
    write_rejects = partial(Quarantine(spark, quarantine).add, rejects_df, load)
    run_concurrently(
        spark, partial(table.upsert, upserts_df.select(*COLUMNS)), write_rejects
    )
