"""Streaming queries that update the charts and the word cloud as works are appended to the store.

Works arrive by harvest date but are aggregated by creation date, which can be decades earlier. These streams
therefore have no watermark and never drop late data. Each refresh publishes the full result as a new table version.
The lexicon and the stop words must not change while a stream's checkpoint is in use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from papertone.functions.dates import DateLike
from papertone.operators.clouds import CLOUD_SIZE, build_cloud
from papertone.operators.requests import CHART_KEY, chart_totals, series_requests
from papertone.operators.scoring import mean_score
from papertone.operators.series import label_polarity, sentiment_series
from papertone.operators.tokens import ABSTRACT, explode_words, tokenize, exclude_words
from papertone.storage.sizes import fits_broadcast
from papertone.storage.tables import VersionedTable
from papertone.streaming.batches import is_batch_committed, publish_once, start_stream

# Intervals at which an open page polls for an updated series and word cloud.
SERIES_REFRESH_INTERVAL = "10 minutes"
CLOUD_REFRESH_INTERVAL = "20 minutes"

TOTALS_SCHEMA = "n_works bigint, score_sum bigint, sentiment double"
_CHART_SCHEMA = "keyword string, start_date date, end_date date"


def series_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of `stream_sentiment_series`."""
    schema = "creation_date date, n_works bigint, sentiment double, polarity string, display_value double"
    return VersionedTable(spark, path, schema)


def cloud_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of `stream_word_frequencies`."""
    return VersionedTable(
        spark, path, "word string, frequency bigint, weight double, position int"
    )


def open_charts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of `stream_charts`."""
    return VersionedTable(
        spark, path, f"{_CHART_SCHEMA}, creation_date date, {TOTALS_SCHEMA}"
    )


def add_totals(
    table: VersionedTable, changes: DataFrame, keys: Sequence[str], batch_name: str
) -> None:
    """Idempotently add a batch's `n_works` and `score_sum` deltas, which may be negative, to a published series."""
    if is_batch_committed(table, batch_name):
        return
    combined = changes.unionByName(table.read().drop("sentiment"))
    totals = combined.groupBy(*keys).agg(
        F.sum("n_works").alias("n_works"), F.sum("score_sum").alias("score_sum")
    )
    table.publish(
        totals.where(F.col("n_works") > 0).withColumn("sentiment", mean_score()),
        batch_name,
    )


def stream_sentiment_series(
    works: DataFrame,
    keyword: str,
    start: DateLike,
    end: DateLike,
    lexicon: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = SERIES_REFRESH_INTERVAL,
) -> StreamingQuery:
    """Incrementally update a keyword's sentiment series.

    This reuses the batch query. The state holds two numbers per day in the date range.
    """
    table = series_table(works.sparkSession, output)

    def publish_batch(series: DataFrame, batch_name: str) -> None:
        # There is only one row per day, so write a single small file sorted by date.
        publish_once(
            table,
            label_polarity(series).repartition(1).sortWithinPartitions("creation_date"),
            batch_name,
        )

    # When the lexicon is broadcast, only daily totals are shuffled, so a few partitions are enough.
    state_partitions = 4 if fits_broadcast(lexicon) else None
    series_stream = sentiment_series(works, keyword, start, end, lexicon)
    return start_stream(
        series_stream,
        publish_batch,
        checkpoint,
        every,
        "complete",
        state_partitions,
        (keyword, start, end),
    )


def stream_word_frequencies(
    works: DataFrame,
    stop_words: DataFrame,
    output: str,
    checkpoint: str,
    k: int = CLOUD_SIZE,
    text_cols: Sequence[str] = ABSTRACT,
    every: str | None = CLOUD_REFRESH_INTERVAL,
) -> StreamingQuery:
    """Incrementally update the word cloud, keeping exact counts of all words as streaming state.

    Counts only increase, so a word can enter the top k only in a batch that contains it. Each refresh therefore
    ranks just the previous cloud and the updated words, rather than the whole vocabulary.
    """
    table = cloud_table(works.sparkSession, output)

    def publish_batch(updated_counts: DataFrame, batch_name: str) -> None:
        candidates = exclude_words(updated_counts, stop_words).unionByName(
            table.read().select("word", "frequency")
        )
        latest_counts = candidates.groupBy("word").agg(
            F.max("frequency").alias("frequency")
        )
        publish_once(table, build_cloud(latest_counts, k), batch_name)

    word_counts = (
        explode_words(tokenize(works, text_cols))
        .groupBy("word")
        .agg(F.count("*").alias("frequency"))
    )
    return start_stream(
        word_counts,
        publish_batch,
        checkpoint,
        every,
        mode="update",
        arguments=(k, text_cols),
    )


def stream_charts(
    works: DataFrame,
    requests: DataFrame,
    lexicon: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = SERIES_REFRESH_INTERVAL,
) -> StreamingQuery:
    """Incrementally update the charts for all valid series requests, in a single pass over each batch of works.

    A chart added later would miss the works already processed, so restarting with additional charts raises
    ValueError. Use a new output path and checkpoint for those charts.
    """
    spark = works.sparkSession
    table = open_charts_table(spark, output)
    tracked_charts = VersionedTable(spark, f"{checkpoint}/charts", _CHART_SCHEMA)
    requested_charts = series_requests(requests).select(*CHART_KEY).distinct()
    if not tracked_charts.latest_tag():
        tracked_charts.publish(requested_charts)
    elif not requested_charts.subtract(tracked_charts.read()).isEmpty():
        raise ValueError(
            f"the requests name charts that the stream at {checkpoint} has not followed from its start"
        )
    charts = tracked_charts.read()

    def publish_batch(batch: DataFrame, batch_name: str) -> None:
        add_totals(
            table,
            chart_totals(batch, charts, lexicon),
            [*CHART_KEY, "creation_date"],
            batch_name,
        )

    return start_stream(works, publish_batch, f"{checkpoint}/stream", every)
