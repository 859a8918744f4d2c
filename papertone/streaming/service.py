"""Streaming analytics service that answers requests from the store as they arrive."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from papertone.operators.requests import replies, request_rejects, series_answers
from papertone.session import run_concurrently
from papertone.storage.commits import append_idempotent
from papertone.storage.quarantine import Quarantine
from papertone.streaming.batches import start_stream

SERIES_ANSWERS_SCHEMA = (
    "request_id bigint, creation_date date, n_works bigint, sentiment double"
)
REPLIES_SCHEMA = (
    "request_id bigint, line_no int, outcome string, label string, value double"
)

REQUEST_POLL_INTERVAL = "5 seconds"


def _serve(
    requests: DataFrame,
    handler: Callable[[DataFrame], DataFrame],
    output: str,
    quarantine: str,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    spark = requests.sparkSession

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        write_rejects = partial(
            Quarantine(spark, quarantine).add, request_rejects(batch_df), batch_name
        )
        run_concurrently(
            spark,
            lambda: append_idempotent(handler(batch_df), output, batch_name),
            write_rejects,
        )

    return start_stream(requests, process_batch, checkpoint, every)


def stream_answers(
    requests: DataFrame,
    read_works: Callable[[], DataFrame],
    lexicon: DataFrame,
    answers: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = REQUEST_POLL_INTERVAL,
) -> StreamingQuery:
    """Append the series for each valid request to `answers`, exactly once, and quarantine invalid requests.

    `read_works` is called for every micro-batch, so answers include works stored since the stream started.
    All requests in a micro-batch share a single scan of the works.
    """
    paths = (answers, quarantine, checkpoint)
    return _serve(
        requests,
        lambda batch_df: series_answers(batch_df, read_works(), lexicon),
        *paths,
        every
    )


def stream_replies(
    requests: DataFrame,
    read_works: Callable[[], DataFrame],
    lexicon: DataFrame,
    stop_words: DataFrame,
    output: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = REQUEST_POLL_INTERVAL,
) -> StreamingQuery:
    """Reply to every series or word cloud request exactly once, in the micro-batch in which it arrives.

    Invalid requests are also quarantined with a rejection reason. Works are read as in `stream_answers`.
    """
    paths = (output, quarantine, checkpoint)
    return _serve(
        requests,
        lambda batch_df: replies(batch_df, read_works(), lexicon, stop_words),
        *paths,
        every
    )


def read_replies(spark: SparkSession, output: str) -> DataFrame:
    """Read all replies written so far."""
    return spark.read.schema(REPLIES_SCHEMA).parquet(output)


def read_series_answers(spark: SparkSession, answers: str) -> DataFrame:
    """Read all series answers written so far."""
    return spark.read.schema(SERIES_ANSWERS_SCHEMA).parquet(answers)
