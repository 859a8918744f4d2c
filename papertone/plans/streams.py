"""Streaming queries that replay a data folder's tables in micro-batches. Each returns its last published result.

The `output` directory holds a stream's tables and checkpoint, so reusing it restarts from that checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.functions.dates import DateLike
from papertone.operators.clouds import CLOUD_SIZE
from papertone.operators.series import sort_series
from papertone.operators.tokens import ABSTRACT, TITLE_AND_ABSTRACT
from papertone.plans.defaults import DAILY_END, KEYWORD, START, YEAR_END
from papertone.session import run_concurrently
from papertone.sources.data_folder import read_spread, read_table
from papertone.sources.mixed_folder import normalize_work_columns
from papertone.sources.store import read_store_with_origin
from papertone.storage.scratch import new_scratch_path
from papertone.streaming import charts, ingest, latest, service
from papertone.streaming.replay import Replay, prepare_shared_folder
from papertone.streaming.shared_folder import read_store_stream, stream_csv_rejects


class _StreamPaths:
    """Output and checkpoint paths for one stream, plus its replay source."""

    def __init__(self, spark: SparkSession, output: str | None):
        root = output or new_scratch_path(spark, "stream")
        self.replay = Replay(spark, f"{root}/landing")
        self.works = f"{root}/works"
        self.result = f"{root}/result"
        self.quarantine = f"{root}/quarantine"
        self.checkpoint = f"{root}/checkpoint"


def _run_ingest_stream(
    spark: SparkSession, data_dir: str, table: str, feed: str, output: str | None
) -> DataFrame:
    paths = _StreamPaths(spark, output)
    responses = paths.replay.table(data_dir, table)
    paths.replay.run(
        ingest.stream_ingest,
        responses,
        paths.works,
        paths.quarantine,
        paths.checkpoint,
        feed,
    )
    return normalize_work_columns(
        read_store_with_origin(spark, paths.works),
        "response_id",
        "item_no",
        "update_date",
    )


def stream_daily_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flatten daily pages as they land and append them to the store with exactly-once semantics."""
    return _run_ingest_stream(spark, data_dir, "offset_pages", "daily", output)


def stream_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append backfill pages to the store as they land, without waiting for their harvests to complete."""
    return _run_ingest_stream(spark, data_dir, "cursor_pages", "backfill", output)


def stream_pages_to_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    output: str | None = None,
) -> DataFrame:
    """Ingest daily pages as they land and update a keyword's monthly sentiment series."""
    paths = _StreamPaths(spark, output)
    lexicon = read_table(spark, data_dir, "lexicon")
    responses = paths.replay.table(data_dir, "offset_pages")
    output_paths = (paths.works, paths.quarantine, paths.result, paths.checkpoint)
    paths.replay.run(
        ingest.stream_ingest_with_series, responses, keyword, lexicon, *output_paths
    )
    return ingest.monthly_series_table(spark, paths.result).read().drop("score_sum")


def stream_harvest_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Monitor running harvests by counting responses, failures and delivered records per feed and hour."""
    paths = _StreamPaths(spark, output)
    responses = (
        paths.replay.table(data_dir, table)
        for table in ("cursor_pages", "offset_pages")
    )
    paths.replay.run(
        ingest.stream_response_counts, *responses, paths.result, paths.checkpoint
    )
    return ingest.harvest_counts_table(spark, paths.result).read()


def stream_sentiment_series(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = YEAR_END,
    output: str | None = None,
) -> DataFrame:
    """Update a keyword's sentiment series as works are appended to the store."""
    paths = _StreamPaths(spark, output)
    lexicon = read_table(spark, data_dir, "lexicon")
    works = paths.replay.table(data_dir, "stored_works")
    paths.replay.run(
        charts.stream_sentiment_series,
        works,
        keyword,
        start,
        end,
        lexicon,
        paths.result,
        paths.checkpoint,
    )
    return charts.series_table(spark, paths.result).read()


def _run_cloud_stream(
    spark: SparkSession,
    data_dir: str,
    k: int,
    texts: tuple[str, ...],
    output: str | None,
) -> DataFrame:
    paths = _StreamPaths(spark, output)
    stop_words = read_table(spark, data_dir, "stop_words")
    works = paths.replay.table(data_dir, "stored_works")
    paths.replay.run(
        charts.stream_word_frequencies,
        works,
        stop_words,
        paths.result,
        paths.checkpoint,
        k,
        texts,
    )
    return charts.cloud_table(spark, paths.result).read()


def stream_word_cloud(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = CLOUD_SIZE,
    output: str | None = None,
) -> DataFrame:
    """Update the word cloud as works are appended to the store."""
    return _run_cloud_stream(spark, data_dir, k, ABSTRACT, output)


def stream_word_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = CLOUD_SIZE,
    output: str | None = None,
) -> DataFrame:
    """Maintain the `k` most frequent words across titles and abstracts combined."""
    return _run_cloud_stream(spark, data_dir, k, TITLE_AND_ABSTRACT, output)


def stream_mixed_folder_charts(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = DAILY_END,
    output: str | None = None,
) -> DataFrame:
    """Maintain a keyword's sentiment series and the word cloud from the feeds' shared Parquet and CSV folder."""
    paths = _StreamPaths(spark, output)
    lexicon, stop_words = (
        read_table(spark, data_dir, table) for table in ("lexicon", "stop_words")
    )
    prepare_shared_folder(spark, data_dir, paths.works, paths.replay.batches)
    files_per_batch = (
        paths.replay.files_per_batch(paths.works, pattern)
        for pattern in ("*.parquet", "*.csv")
    )
    works = read_store_stream(spark, paths.works, *files_per_batch)
    series_path = f"{paths.result}/series"
    cloud_path = f"{paths.result}/cloud"
    series_args = (keyword, start, end, lexicon)
    queries = (
        paths.replay.start(
            charts.stream_sentiment_series,
            works,
            *series_args,
            series_path,
            f"{paths.checkpoint}/series",
        ),
        paths.replay.start(
            charts.stream_word_frequencies,
            works,
            stop_words,
            cloud_path,
            f"{paths.checkpoint}/cloud",
        ),
        paths.replay.start(
            stream_csv_rejects,
            spark,
            paths.works,
            paths.quarantine,
            f"{paths.checkpoint}/rejects",
        ),
    )
    run_concurrently(spark, *(query.awaitTermination for query in queries))
    series = sort_series(charts.series_table(spark, series_path).read())
    cloud = charts.cloud_table(spark, cloud_path).read()
    chart_rows = series.select(
        F.lit("sentiment"),
        "position",
        F.col("creation_date").cast("string"),
        "n_works",
        "sentiment",
    )
    chart_rows = chart_rows.union(
        cloud.select(F.lit("cloud"), "position", "word", "frequency", "weight")
    )
    return chart_rows.toDF("chart", "position", "label", "n", "value")


def stream_open_charts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the charts for all open requests from a single stream of works."""
    paths = _StreamPaths(spark, output)
    requests, lexicon = (
        read_table(spark, data_dir, table) for table in ("chart_requests", "lexicon")
    )
    works = paths.replay.table(data_dir, "stored_works")
    paths.replay.run(
        charts.stream_charts, works, requests, lexicon, paths.result, paths.checkpoint
    )
    return charts.open_charts_table(spark, paths.result).read().drop("score_sum")


def stream_latest_works(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert incoming records into a table holding the latest version of each DOI."""
    paths = _StreamPaths(spark, output)
    works = paths.replay.table(data_dir, "stored_works")
    paths.replay.run(
        latest.stream_latest_versions,
        works,
        paths.works,
        paths.quarantine,
        paths.checkpoint,
    )
    return latest.read_latest_works(spark, paths.works)


def stream_sentiment_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = KEYWORD,
    start: DateLike = START,
    end: DateLike = YEAR_END,
    output: str | None = None,
) -> DataFrame:
    """Maintain a keyword's sentiment series, retracting the contributions of superseded work versions."""
    paths = _StreamPaths(spark, output)
    lexicon = read_table(spark, data_dir, "lexicon")
    works = paths.replay.table(data_dir, "stored_works")
    paths.replay.run(
        latest.stream_latest_series,
        works,
        keyword,
        start,
        end,
        lexicon,
        paths.works,
        paths.result,
        paths.checkpoint,
    )
    return latest.latest_series_table(spark, paths.result).read().drop("score_sum")


def stream_answer_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Serve sentiment series requests from the store as they arrive."""
    paths = _StreamPaths(spark, output)
    lexicon = read_table(spark, data_dir, "lexicon")
    requests = paths.replay.table(data_dir, "chart_requests")
    read_works = partial(read_spread, spark, data_dir, "stored_works")
    paths.replay.run(
        service.stream_answers,
        requests,
        read_works,
        lexicon,
        paths.result,
        paths.quarantine,
        paths.checkpoint,
    )
    return service.read_series_answers(spark, paths.result)


def stream_request_service(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Serve series and word cloud requests as they arrive, recording an outcome for each."""
    paths = _StreamPaths(spark, output)
    lookup_tables = (
        read_table(spark, data_dir, table) for table in ("lexicon", "stop_words")
    )
    requests = paths.replay.table(data_dir, "chart_requests")
    read_works = partial(read_spread, spark, data_dir, "stored_works")
    paths.replay.run(
        service.stream_replies,
        requests,
        read_works,
        *lookup_tables,
        paths.result,
        paths.quarantine,
        paths.checkpoint,
    )
    return service.read_replies(spark, paths.result)
