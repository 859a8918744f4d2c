"""Harvesting of live API responses into a landing folder for batch and streaming ingestion."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from papertone.functions.dates import DateLike, parse_date_range
from papertone.sources.api import (
    WorksApi,
    day_slices,
    harvest_by_cursor,
    harvest_by_offset,
)
from papertone.storage.commits import (
    append_idempotent,
    recover_append,
    generate_write_name,
)

logger = logging.getLogger(__name__)

HARVESTERS = {"cursor": harvest_by_cursor, "offset": harvest_by_offset}


def harvest_days(
    spark: SparkSession,
    api: WorksApi,
    pagination: str,
    start: DateLike,
    end: DateLike,
    landing_path: str,
    narrow_by: Sequence[str] = (),
    load: str | None = None,
    days_per_batch: int = 32,
) -> int:
    """Fetch works updated from `start` to `end` with 'cursor' or 'offset' pagination, and count the responses written.

    Responses are committed in batches of `days_per_batch` days. A restart with the same `load` fetches only
    the missing batches, so a late failure in a multi-year harvest loses at most one batch.
    """
    start_date, end_date = parse_date_range(start, end)
    load = load or generate_write_name()
    n_responses = 0
    for day_offset in range(0, (end_date - start_date).days + 1, days_per_batch):
        batch_start = start_date + timedelta(day_offset)
        batch_end = min(batch_start + timedelta(days_per_batch - 1), end_date)
        write_name = f"{load}-{batch_start}-{batch_end}"
        if not recover_append(spark, landing_path, write_name):
            n_responses += append_idempotent(
                HARVESTERS[pagination](
                    day_slices(spark, batch_start, batch_end, narrow_by), api
                ),
                landing_path,
                write_name,
            )
            logger.info("harvested up to %s: %d responses", batch_end, n_responses)
    return n_responses
