"""DataFrame helpers shared by the corpus jobs."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.functions.columns import null_to_empty
from papertone.operators.components import connected_components
from papertone.session import SHUFFLE_PARTITIONS
from papertone.storage.scratch import staged
from papertone.storage.sizes import prepare_join_keys

# Salted joins split skewed keys into buckets of about ROWS_PER_SALT rows. At most MAX_SALTED_KEYS keys are broadcast.
ROWS_PER_SALT = 64
MAX_SALTED_KEYS = 10_000


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join `df` to `groups` (one row per key), salting large groups to avoid skew.

    `groups` must hold each group's size in `n_rows`, which is dropped. Rows with a skewed or null join key are
    salted by the hash of the `salt_by` column. Both sides are shuffled, and `df` is scanned once.
    """
    max_salts = 8 * get_shuffle_partitions(df.sparkSession)
    skewed = (
        groups.where(F.col("n_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"), key)
        .limit(MAX_SALTED_KEYS)
    )
    salts_per_key = F.least(F.ceil(F.col("n_rows") / ROWS_PER_SALT), F.lit(max_salts))
    salted_keys = F.broadcast(skewed.select(key, salts_per_key.alias("n_salts")))
    n_salts = F.when(F.col(key).isNull(), max_salts).otherwise(
        F.coalesce("n_salts", F.lit(1))
    )
    left = df.join(salted_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    right = groups.join(salted_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        left.drop("n_salts")
        .join(right.drop("n_salts", "n_rows"), [key, "salt"], how)
        .drop("salt")
    )


def with_connected_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column with each `node`'s connected component id, given edges `(a, b)`."""
    joined = nodes.join(connected_components(edges), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def with_component_min(nodes: DataFrame, edges: DataFrame, label_col: str) -> DataFrame:
    """Add a `smallest` column with the minimum of `label_col` over each `node`'s connected component."""
    members = staged(with_connected_component(nodes, edges))
    components = members.groupBy("component").agg(
        F.min(label_col).alias("smallest"), F.count("*").alias("n_rows")
    )
    return salted_join(members, components, "component", "node").drop("component")


def tile_key(block: Column, other_block: Column) -> Column:
    """Return the key of the tile that compares two blocks, regardless of their order."""
    return F.struct(
        F.least(block, other_block).alias("low"),
        F.greatest(block, other_block).alias("high"),
    )


def document_key(*content_cols: str) -> Column:
    """Build a non-null key that distinguishes rows by `doc_id` and a hash of the given columns."""
    digest = F.xxhash64(
        F.col("doc_id").isNull(),
        *content_cols,
        *(F.col(name).isNull() for name in content_cols),
    )
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        digest.alias("digest"),
    )


def filter_by_key(docs: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join `docs` to a single-column DataFrame of keys, which is broadcast if it is small."""
    join_keys = prepare_join_keys(keys.toDF("key")).alias("listed")
    keyed_docs = docs.select(F.struct("*").alias("row"), key.alias("own_key"))
    return keyed_docs.join(
        join_keys, F.col("own_key") == F.col("listed.key"), how
    ).select("row.*")


class WorkerSingleton:
    """Lazily builds an expensive object from broadcast arguments once per Python worker and reuses it across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
