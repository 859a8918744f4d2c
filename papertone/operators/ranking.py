"""Global and per-group top-k selection, and exact quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertone.session import SHUFFLE_PARTITIONS


def top(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows by `order`, with a 1-based `position`. Each task emits only its local top `k`."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.withColumn(
        "position", F.row_number().over(Window.orderBy(*order))
    ).orderBy("position")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group by `order`, with a 1-based `position`.

    For `k` up to the window group limit threshold, Spark limits each group to `k` rows per task before the shuffle,
    so a huge group costs no more than a small one. For larger `k`, groups are first limited within salt buckets.
    """
    conf = df.sparkSession.conf

    def take_top_k(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn("position", position).where(F.col("position") <= k)

    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_salt_buckets = int(conf.get(SHUFFLE_PARTITIONS))
        df = take_top_k(
            df, *group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(n_salt_buckets))
        )
    return take_top_k(df, *group_cols)


def with_cumulative_counts(
    histogram: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Add the running total `n_up_to` and group total `n_in_group` of the counts `n`, for use with `quantile`."""
    cumulative = Window.partitionBy(group_col).orderBy(value_col)
    unbounded = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "n_up_to": F.sum("n").over(cumulative),
            "n_in_group": F.sum("n").over(unbounded),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least `percent` percent of the group's rows at or below it."""
    return F.min(
        F.when(
            F.col("n_up_to") * 100 >= F.col("n_in_group") * percent, F.col(value_col)
        )
    )
