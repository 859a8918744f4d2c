"""DuckDB reference SQL defining the expected output of each stream after all input is processed."""

from papertone.plans import feeds_sql as feeds
from papertone.plans.ingest_sql import MIXED_WORKS
from papertone.plans.sentiment_sql import ANSWER_LINES
from papertone.plans.shared_sql import (
    LATEST,
    MEAN_SCORE,
    NOT_STOP_WORD,
    VALID_SERIES_REQUESTS,
    cloud,
    matches,
    try_parse_date,
    scored,
    texts,
)

WORKS_OF_ALL_DAILY_PAGES = f"""
SELECT response_id, item_no, update_date, {feeds.work_columns("daily")}
FROM {feeds.records(feeds.responses("offset_pages"))} WHERE doi IS NOT NULL"""

WORKS_OF_ALL_BACKFILL_PAGES = f"""
SELECT response_id, item_no, update_date, {feeds.work_columns("backfill")}
FROM {feeds.records(feeds.responses("cursor_pages"))} WHERE doi IS NOT NULL"""

CLOUD_OF_TITLES_AND_ABSTRACTS = f"""
WITH {texts(text="concat(title, ' ', abstract)")},
counts AS (SELECT word, count(*) AS frequency FROM occurrences WHERE {NOT_STOP_WORD} GROUP BY word) {cloud("counts")}"""

MONTHLY_SERIES_OF_PAGES = f"""
WITH {scored(f"({WORKS_OF_ALL_DAILY_PAGES})")}
SELECT date_trunc('month', day)::DATE AS creation_month, count(*) AS n_works, {MEAN_SCORE} AS sentiment
FROM scored WHERE day IS NOT NULL AND list_contains(words, 'climate') GROUP BY ALL"""

HOURLY_RESPONSE_COUNTS = f"""
WITH {feeds.ALL_RESPONSES}
SELECT feed, fetched_at::DATE AS fetch_date, hour(fetched_at)::INT AS fetch_hour, count(*) AS n_responses,
    count(*) FILTER (NOT is_page) AS n_failed, count(*) FILTER (is_page AND len(items) = 0) AS n_empty,
    sum(len(items))::BIGINT AS n_items,
    sum(len([1 FOR item IN items IF (item ->> 'DOI') IS NULL]))::BIGINT AS n_without_doi
FROM all_responses GROUP BY ALL"""

OPEN_CHARTS = f"""
WITH {scored()}, {VALID_SERIES_REQUESTS}
SELECT DISTINCT phrase AS keyword, first_day AS start_date, last_day AS end_date, day AS creation_date, n_works,
    sentiment
FROM series"""

SERIES_BY_REQUEST = f"""
WITH {scored()}, {VALID_SERIES_REQUESTS} SELECT request_id, day AS creation_date, n_works, sentiment FROM series"""

LATEST_WITH_DELIVERIES = f"""
WITH {LATEST}
SELECT doi, title, authors, abstract, {try_parse_date("creation_date")} AS creation_date, update_date, n_deliveries
FROM latest JOIN (SELECT doi, count(*) AS n_deliveries FROM stored_works GROUP BY doi) USING (doi)"""

SERIES_OF_LATEST_ABSTRACTS = f"""
WITH {LATEST}, {scored("current_works")}
SELECT day AS creation_date, count(*) AS n_works, {MEAN_SCORE} AS sentiment
FROM scored WHERE {matches()} GROUP BY day"""

CHARTS_OF_MIXED_WORKS = f"""
WITH {scored(f"({MIXED_WORKS})")},
counts AS (SELECT word, count(*) AS frequency FROM occurrences WHERE {NOT_STOP_WORD} GROUP BY word)
SELECT 'sentiment' AS chart, row_number() OVER (ORDER BY day)::INT AS position, day::VARCHAR AS label, count(*) AS n,
    {MEAN_SCORE} AS value
FROM scored WHERE {matches(end="2024-09-30")} GROUP BY day
UNION ALL SELECT 'cloud', position, word, frequency, weight FROM ({cloud("counts")})"""

REPLIES_WITH_OUTCOMES = f"""
WITH {scored()}, {VALID_SERIES_REQUESTS}
SELECT request_id, coalesce(line_no, 0) AS line_no,
    CASE WHEN line_no IS NOT NULL THEN 'answered'
        WHEN flag = 1 OR request_id IN (SELECT request_id FROM valid) THEN 'empty' ELSE 'rejected' END AS outcome,
    label, value
FROM chart_requests LEFT JOIN ({ANSWER_LINES}) USING (request_id)"""
