"""Key lookups that use an inline literal, a broadcast join or a skew join depending on the lookup table's size."""

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from papertone.storage.scratch import staged
from papertone.storage.sizes import fits_broadcast

# Size limits for embedding a table in the query plan (5 MB in total).
MAX_INLINE_ROWS = 20_000
MAX_INLINE_ROW_BYTES = 250

# A key is hot if it exceeds this fraction of the rows, so there are at most 1 / HOT_SHARE hot keys.
HOT_SHARE = 1e-4

# Number of salt buckets for joining a stream to a lookup too large to broadcast. The lookup is replicated per bucket.
STREAM_SALT_BUCKETS = 16


@dataclass(frozen=True)
class InlineLookup:
    """A small lookup table embedded in the query plan for use in array expressions.

    A join would require exploding each text and shuffling to regroup it. Spark map lookups are linear scans,
    so the entries are hash-bucketed into an array of small maps.
    """

    keys: list[str]
    maps: Column

    def get(self, key: Column) -> Column:
        """Return the value for `key`, or null if it is missing."""
        return F.try_element_at(
            F.get(self.maps, F.pmod(F.hash(key), F.lit(_n_maps(len(self.keys))))), key
        )

    def has(self, key: Column) -> Column:
        """Return whether the table contains `key`."""
        return self.get(key).isNotNull()

    def get_all(self, keys: Column | str) -> Column:
        """Return the values for an array of keys in order, skipping missing keys."""
        return F.array_compact(F.transform(keys, self.get))


def _n_maps(n_keys: int) -> int:
    return n_keys // 2 + 1


def inline_lookup(
    table: DataFrame, key: str, value: str, many: bool = False
) -> InlineLookup | None:
    """Build an inline lookup from a table with string keys, or return None if the table is too large.

    With `many`, a key can have multiple rows and maps to an array of their distinct values.
    """
    entry_json = F.to_json(F.struct(key, value))
    bounded_json = F.when(
        F.octet_length(entry_json) <= MAX_INLINE_ROW_BYTES, entry_json
    )
    collected = (
        table.select(F.hash(key), bounded_json).limit(MAX_INLINE_ROWS + 1).collect()
    )
    if len(collected) > MAX_INLINE_ROWS or not all(text for _, text in collected):
        return None
    entries = [
        (key_hash, json.loads(text)) for key_hash, text in sorted(set(collected))
    ]
    keys = sorted({row[key] for _, row in entries})
    buckets: list[dict] = [{} for _ in range(_n_maps(len(keys)))]
    for key_hash, row in entries:
        if many:
            buckets[key_hash % len(buckets)].setdefault(row[key], []).append(row[value])
        else:
            buckets[key_hash % len(buckets)][row[key]] = row[value]
    value_type = table.schema[value].dataType
    schema = ArrayType(
        MapType(StringType(), ArrayType(value_type) if many else value_type)
    )
    return InlineLookup(keys, F.from_json(F.lit(json.dumps(buckets)), schema))


@dataclass
class SkewedRows:
    """A DataFrame with a potentially skewed join key, for joining to lookup tables with one row per key."""

    rows: DataFrame
    key: str

    def join(
        self, lookup: DataFrame, how: str = "inner", small: bool | None = None
    ) -> DataFrame:
        """Perform an inner or left join without shuffling all rows of a hot key to one task.

        A small lookup is broadcast. For a large one, only the hot-key entries are broadcast and the remaining
        rows are shuffled. A stream's hot keys cannot be counted in advance, so all of its keys are salted.
        Callers in a loop can pass `small` to reuse an earlier `fits_broadcast` result.
        """
        if fits_broadcast(lookup) if small is None else small:
            return self.rows.join(F.broadcast(lookup), self.key, how)
        if self.rows.isStreaming:
            replicated_lookup = lookup.withColumn(
                "lane", F.explode(F.lit(list(range(STREAM_SALT_BUCKETS))))
            )
            salted_rows = self.rows.withColumn(
                "lane", F.spark_partition_id() % STREAM_SALT_BUCKETS
            )
            return salted_rows.join(replicated_lookup, [self.key, "lane"], how).drop(
                "lane"
            )
        hot_keys = F.broadcast(self._hot_keys)
        hot_entries = F.broadcast(lookup.join(hot_keys, self.key, "left_semi"))
        hot_rows = self.rows.join(hot_keys, self.key, "left_semi").join(
            hot_entries, self.key, how
        )
        return hot_rows.unionByName(
            self.rows.join(hot_keys, self.key, "left_anti").join(lookup, self.key, how)
        )

    @cached_property
    def _hot_keys(self) -> DataFrame:
        counts = self.rows.groupBy(self.key).count()
        return staged(
            counts.where(F.col("count") > max(1, HOT_SHARE * self.rows.count())).select(
                self.key
            )
        )
