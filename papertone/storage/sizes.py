"""Table size checks for broadcast joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertone.functions.columns import total

MAX_BROADCAST_BYTES = 128 << 20


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table of string and numeric columns and return whether it is small enough to broadcast."""
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(32 + 16 * len(table.columns)).cast("bigint"))
    return table.agg(total(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES


def prepare_join_keys(keys: DataFrame) -> DataFrame:
    """Prepare keys for a semi or anti join: broadcast them if they fit, otherwise deduplicate them to avoid skew."""
    return F.broadcast(keys) if fits_broadcast(keys) else keys.distinct()
