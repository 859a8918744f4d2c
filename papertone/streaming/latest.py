"""Streaming jobs that upsert the latest version of each work.

The text columns break ties between versions, so the state is as large as the corpus. It is therefore kept
in a Parquet table rather than in the state store, and each micro-batch writes only the affected DOIs.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from papertone import schemas
from papertone.functions.columns import has_doi
from papertone.functions.dates import DateLike, parse_date_range
from papertone.functions.text import tokenize_keyword
from papertone.operators.filters import (
    mark_matches,
    matching_works,
    parse_creation_date,
)
from papertone.operators.scoring import score_sentiment, sentiment_totals
from papertone.operators.versions import latest_versions
from papertone.session import run_concurrently
from papertone.storage.quarantine import Quarantine, as_rejects
from papertone.storage.sizes import prepare_join_keys
from papertone.storage.tables import KeyedTable, VersionedTable
from papertone.streaming.batches import is_batch_committed, start_stream
from papertone.streaming.charts import (
    SERIES_REFRESH_INTERVAL,
    TOTALS_SCHEMA,
    add_totals,
)

_VERSION_COLUMNS = (*schemas.WORK_COLUMNS, "update_date")
_VERSION_SCHEMA = f"{schemas.WORK_AS_TEXT}, update_date date"
_SCORED_VERSION_SCHEMA = f"{_VERSION_SCHEMA}, score bigint, batch string, replaced_date string, replaced_score bigint"


def _merge_deliveries(deliveries: DataFrame) -> DataFrame:
    latest_df = latest_versions(deliveries, F.sum("n_deliveries").alias("n_all"))
    return latest_df.select(*_VERSION_COLUMNS, F.col("n_all").alias("n_deliveries"))


def _latest_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        f"{_VERSION_SCHEMA}, n_deliveries bigint",
        "doi",
        merge=_merge_deliveries,
    )


def read_latest_works(spark: SparkSession, path: str) -> DataFrame:
    """Read each DOI's latest version and delivery count from the table maintained by `stream_latest_versions`."""
    return parse_creation_date(_latest_table(spark, path).read())


def stream_latest_versions(
    works: DataFrame,
    path: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = SERIES_REFRESH_INTERVAL,
) -> StreamingQuery:
    """Upsert each micro-batch into a table of latest versions, and quarantine rows without a DOI.

    Versions are ordered by harvest date, not arrival time, so a late-arriving version never overwrites a newer one.
    """
    spark = works.sparkSession
    table = _latest_table(spark, path)

    def upsert(batch_df: DataFrame, batch_name: str) -> None:
        if not is_batch_committed(table, batch_name):
            table.upsert(
                _merge_deliveries(
                    batch_df.select(*_VERSION_COLUMNS, F.lit(1).alias("n_deliveries"))
                ),
                batch_name,
            )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        rejects_df = as_rejects(
            batch_df.where(~has_doi()),
            F.lit("store"),
            F.col("source_file"),
            F.lit("missing_doi"),
        )
        write_rejects = partial(
            Quarantine(spark, quarantine).add, rejects_df, batch_name
        )
        run_concurrently(spark, partial(upsert, batch_df, batch_name), write_rejects)

    return start_stream(works, process_batch, checkpoint, every)


def latest_series_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of `stream_latest_series`."""
    return VersionedTable(spark, path, f"creation_date date, {TOTALS_SCHEMA}")


def _read_existing_versions(state_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the state table's rows for the incoming DOIs.

    Text columns only break ties within a harvest date, so they are read only for the batch's date range. For the
    remaining rows, which are nearly the whole table, only a few small columns are scanned.
    """
    update_date = F.col("update_date")
    min_date, max_date, has_null_date = incoming_df.agg(
        F.min(update_date), F.max(update_date), F.bool_or(update_date.isNull())
    ).first()
    can_tie = (update_date.isNull() & F.lit(bool(has_null_date))) | (
        update_date.between(str(min_date), str(max_date)) if min_date else F.lit(False)
    )
    pruned_df = state_df.where(~can_tie.eqNullSafe(True)).drop(
        "title", "authors", "abstract"
    )
    candidates_df = state_df.where(can_tie).unionByName(
        pruned_df, allowMissingColumns=True
    )
    return candidates_df.join(
        prepare_join_keys(incoming_df.select("doi")), "doi", "left_semi"
    )


def _get_new_latest_versions(
    incoming_df: DataFrame, existing_df: DataFrame, batch_name: str
) -> DataFrame:
    """Return incoming versions that are now the latest, with the creation date and score of those they replace."""
    candidates_df = incoming_df.select(
        *_VERSION_COLUMNS, "score", F.lit(batch_name).alias("batch")
    )
    candidates_df = candidates_df.unionByName(
        existing_df.select(*_VERSION_COLUMNS, "score"), allowMissingColumns=True
    )
    is_existing = F.col("batch").isNull()
    replaced_date = F.max(F.when(is_existing, F.col("creation_date"))).alias(
        "replaced_date"
    )
    replaced_score = F.max(F.when(is_existing, F.col("score"))).alias("replaced_score")
    return latest_versions(candidates_df, replaced_date, replaced_score).where(
        ~is_existing
    )


def _compute_series_deltas(upserted_df: DataFrame) -> DataFrame:
    """Return series deltas that add the upserted versions and retract the versions they replace."""
    stacked_deltas = F.stack(
        F.lit(2),
        "creation_date",
        "score",
        F.lit(1),
        "replaced_date",
        -F.col("replaced_score"),
        F.lit(-1),
    )
    deltas_df = upserted_df.select(
        stacked_deltas.alias("creation_date", "score_sum", "n_works")
    )
    return parse_creation_date(deltas_df.where(F.col("score_sum").isNotNull()))


def stream_latest_series(
    works: DataFrame,
    keyword: str,
    start: DateLike,
    end: DateLike,
    lexicon: DataFrame,
    path: str,
    output: str,
    checkpoint: str,
    every: str | None = SERIES_REFRESH_INTERVAL,
) -> StreamingQuery:
    """Incrementally update a keyword's series, counting only the latest version of each DOI.

    The state table at `path` holds every DOI's latest version, with its score if it matches. Each micro-batch first
    upserts its new latest versions, along with the dates and scores they replace. The series is then updated from
    those persisted rows, so a failure between the two steps loses no data.
    """
    chart_args = (tokenize_keyword(keyword), *parse_date_range(start, end))
    state_table = KeyedTable(works.sparkSession, path, _SCORED_VERSION_SCHEMA, "doi")
    series_table = latest_series_table(works.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with_doi_df = batch_df.where(has_doi())
        without_doi_df = batch_df.where(~has_doi())
        if not is_batch_committed(state_table, batch_name):
            scored_df = score_sentiment(
                mark_matches(with_doi_df, keyword, start, end), lexicon
            )
            incoming_df = scored_df.withColumn(
                "score", F.when(F.col("matches"), F.col("score"))
            )
            state_table.upsert(
                _get_new_latest_versions(
                    incoming_df,
                    _read_existing_versions(state_table.read(), with_doi_df),
                    batch_name,
                ),
                batch_name,
            )
        deltas_df = _compute_series_deltas(
            state_table.last_written().where(F.col("batch") == batch_name)
        )
        without_doi_totals_df = sentiment_totals(
            matching_works(without_doi_df, keyword, start, end),
            lexicon,
            "creation_date",
        )
        add_totals(
            series_table,
            deltas_df.unionByName(without_doi_totals_df),
            ["creation_date"],
            batch_name,
        )

    return start_stream(works, process_batch, checkpoint, every, arguments=chart_args)
