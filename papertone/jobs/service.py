"""Batch job that answers analytics service requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from papertone.operators.requests import answer_lines, request_rejects
from papertone.session import run_concurrently
from papertone.storage.commits import append_idempotent
from papertone.storage.quarantine import Quarantine

ANSWER_LINES_SCHEMA = "request_id bigint, line_no int, label string, value double"


def serve_requests(
    requests: DataFrame,
    works: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    answers: str,
    quarantine: str,
    load: str | None = None,
) -> list[int]:
    """Append the answers to valid requests, keeping each request's lines together, and quarantine invalid requests.

    Returns the number of lines written and the number of requests rejected.
    """

    def write_answers() -> int:
        lines = answer_lines(requests, works, lexicon, stop_words)
        return append_idempotent(
            lines.sortWithinPartitions("request_id", "line_no"), answers, load
        )

    spark = requests.sparkSession
    return run_concurrently(
        spark,
        write_answers,
        partial(Quarantine(spark, quarantine).add, request_rejects(requests), load),
    )


def read_answers(spark: SparkSession, answers: str) -> DataFrame:
    """Read all answer lines written so far."""
    return spark.read.schema(ANSWER_LINES_SCHEMA).parquet(answers)
