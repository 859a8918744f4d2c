"""Bloom filter of stored DOIs, which lets works that are definitely new skip the merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.functions.columns import has_doi
from papertone.operators.membership import (
    KEYS_PER_BLOCK,
    build_bloom_filter,
    with_membership,
)
from papertone.storage.tables import VersionedTable


def _get_bloom_filter_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the Bloom filter table. Each version is tagged with its block count."""
    return VersionedTable(spark, path, "block bigint, bits bigint")


def save_doi_bloom_filter(works: DataFrame, path: str) -> None:
    """Build and publish a Bloom filter of the store's DOIs, sized at 16 bits per row."""
    n_blocks = works.count() // KEYS_PER_BLOCK + 1
    _get_bloom_filter_table(works.sparkSession, path).publish(
        build_bloom_filter(works.where(has_doi()), "doi", n_blocks), str(n_blocks)
    )


def probe_doi_bloom_filter(records: DataFrame, path: str) -> DataFrame:
    """Return `n_records` and `maybe_stored` per incoming DOI. The flag is false only if the DOI is definitely new."""
    bloom_table = _get_bloom_filter_table(records.sparkSession, path)
    version = bloom_table.current()
    incoming_df = (
        records.where(has_doi()).groupBy("doi").agg(F.count("*").alias("n_records"))
    )
    return with_membership(
        incoming_df, "doi", bloom_table.read(version), int(version.tag), "maybe_stored"
    )
