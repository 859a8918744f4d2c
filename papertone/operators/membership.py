"""Approximate key membership using a blocked Bloom filter stored as a DataFrame.

Each key sets a few bits in one 64-bit block. The filter is built with an aggregation and probed with a join, so it
never has to fit in one machine's memory.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertone.storage.sizes import fits_broadcast

# These values give a false positive rate of about 0.4%.
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 6

# Maximum number of blocks in a broadcast filter. Additional keys only raise the false positive rate.
MAX_BROADCAST_BLOCKS = 1 << 23


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("block")


def _bit_mask(key: str) -> Column:
    key_hash = F.xxhash64(F.lit("bits"), key)
    bit_positions = (
        F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def build_bloom_filter(members: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over a table's keys, as `(block, bits)` rows."""
    return members.groupBy(_block_index(key, n_blocks)).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )


def with_membership(
    df: DataFrame, key: str, bloom_filter: DataFrame, n_blocks: int, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is false only for keys that are definitely not in the filter."""
    probed = df.select("*", _block_index(key, n_blocks)).join(
        bloom_filter, "block", "left"
    )
    mask = _bit_mask(key)
    return probed.select(
        *df.columns, F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias(flag_col)
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep all rows whose key appears in the single-column `keys` table, without shuffling `df`.

    If `keys` is too large to broadcast, a size-bounded Bloom filter is used instead, which also keeps all rows
    of a few false positive keys.
    """
    (key,) = keys.columns
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), key, "left_semi").select(*df.columns)
    n_blocks = min(keys.count() // KEYS_PER_BLOCK + 1, MAX_BROADCAST_BLOCKS)
    bloom_filter = F.broadcast(build_bloom_filter(keys, key, n_blocks))
    return (
        with_membership(df, key, bloom_filter, n_blocks, "may_be_member")
        .where("may_be_member")
        .drop("may_be_member")
    )
