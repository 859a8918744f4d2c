"""DuckDB reference SQL for the ingestion queries."""

from papertone.plans import feeds_sql as feeds
from papertone.plans.shared_sql import (
    MEAN_SCORE,
    NOT_STOP_WORD,
    cloud,
    matches,
    try_parse_date,
    scored,
    words,
)

DUMP_WORKS = f"SELECT source_file, {feeds.work_columns('dump')} FROM {feeds.records(feeds.dump_files())}"

REISSUED_DUMP_WORKS = f"""
WITH outputs AS (
    SELECT * FROM (
        SELECT 1 AS load_no, * FROM {feeds.dump_files()}
        UNION ALL SELECT 2, * FROM {feeds.dump_files("dump_reissues")}
    ) WHERE items IS NOT NULL QUALIFY load_no = max(load_no) OVER (PARTITION BY file_name)
)
SELECT source_file, load_no, doi, title, creation_date
FROM (SELECT source_file, load_no, {feeds.work_columns("dump")} FROM {feeds.records("outputs")})"""

BACKFILL_WORKS = f"""
WITH RECURSIVE {feeds.cursor_walk("update_date BETWEEN '2021-07-01' AND '2024-08-31'")}
SELECT harvest_id, update_date, {feeds.work_columns("backfill")} FROM {feeds.records("chain")} WHERE doi IS NOT NULL"""

DAILY_WORKS = f"""
WITH RECURSIVE {feeds.OFFSET_WALK}
SELECT {feeds.work_columns("daily")} FROM {feeds.records("visited")} WHERE doi IS NOT NULL"""

RESUMED_HARVESTS = f"""
WITH RECURSIVE {feeds.cursor_walk()},
loaded AS (
    SELECT harvest_id, page_no, page_cursor, len([1 FOR item IN items IF (item ->> 'DOI') IS NOT NULL]) AS n_rows,
        max(fetched_at) OVER (PARTITION BY harvest_id ORDER BY page_no) < '2024-08-01' AS early
    FROM chain
)
SELECT harvest_id, count(*) FILTER (early) AS pages_before, count(*) FILTER (NOT early) AS pages_after,
    arg_min(page_cursor, page_no) FILTER (NOT early) AS resume_cursor,
    coalesce(sum(n_rows) FILTER (early), 0)::BIGINT AS rows_before, coalesce(sum(n_rows), 0)::BIGINT AS rows_final
FROM (SELECT DISTINCT harvest_id FROM cursor_pages) LEFT JOIN loaded USING (harvest_id) GROUP BY harvest_id"""

MIXED_WORKS = rf"""
WITH csv_records AS (
    SELECT file_name, update_date,
        [
            CASE WHEN field LIKE '"%' THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,"]*),', 1)
        ] AS fields
    FROM (
        SELECT *, unnest(regexp_extract_all(body, '(?s)((?:"(?:[^"\\]|\\.)*"|[^"\n])*)\n', 1)) AS line FROM csv_batches
    )
),
both_formats AS (
    SELECT 'parquet' AS file_format, source_file, update_date, [doi, title, authors, abstract, creation_date] AS fields
    FROM stored_works UNION ALL SELECT 'csv', * FROM csv_records WHERE len(fields) = 5
)
SELECT file_format, source_file, update_date, coalesce(fields[1], '') AS doi, coalesce(fields[2], '') AS title,
    coalesce(fields[3], '') AS authors, coalesce(fields[4], '') AS abstract, {try_parse_date("fields[5]")} AS creation_date
FROM both_formats"""

REJECTED_INPUT = f"""
WITH {feeds.ALL_RESPONSES}
SELECT 'dump' AS feed, file_name AS origin, 0 AS item_no, if(is_json, 'no_items', 'bad_json') AS reason
FROM {feeds.dump_files()} WHERE items IS NULL
UNION ALL SELECT feed, response_id::VARCHAR, 0, if(http_status = 200, 'bad_json', 'http_error')
FROM all_responses WHERE NOT is_page
UNION ALL SELECT feed, response_id::VARCHAR, item_no, 'missing_doi'
FROM {feeds.records("all_responses")} WHERE doi IS NULL"""

RAW_PAGE_ITEMS = f"""
WITH {feeds.ALL_RESPONSES}
SELECT feed, response_id, item_no, update_date, doi, abstract, created.date_time,
    coalesce(len(title), 0)::INT AS n_titles, coalesce(len(author), 0)::INT AS n_authors
FROM {feeds.records("all_responses")}"""

_LOADED = f"""
loaded AS (
    SELECT 'dump' AS feed, abstract, creation_date FROM ({DUMP_WORKS})
    UNION ALL SELECT 'backfill', abstract, creation_date FROM ({BACKFILL_WORKS})
    UNION ALL SELECT 'daily', abstract, creation_date FROM ({DAILY_WORKS})
)"""

SERIES_BY_FEED = f"""
WITH {_LOADED}, {scored("loaded")}
SELECT day AS creation_date, count(*) FILTER (feed = 'dump') AS n_dump,
    count(*) FILTER (feed = 'backfill') AS n_backfill, count(*) FILTER (feed = 'daily') AS n_daily,
    {MEAN_SCORE} AS sentiment
FROM scored WHERE {matches("climate", "2020-01-01", "2024-09-30")} GROUP BY day"""

CLOUD_AFTER_FEEDS = f"""
WITH {_LOADED},
counts AS (
    SELECT word, count(*) AS frequency, count(*) FILTER (feed IS NULL) AS frequency_before
    FROM (SELECT feed, unnest({words("abstract")}) AS word FROM (
        SELECT feed, abstract FROM loaded UNION ALL SELECT NULL, abstract FROM stored_works
    ))
    WHERE {NOT_STOP_WORD} GROUP BY word
) {cloud("counts")}"""

CURRENT_WORKS_OF_SHARED_FOLDER = f"""
WITH delivered AS (
    SELECT * EXCLUDE (file_format, source_file) FROM ({MIXED_WORKS})
    UNION ALL BY NAME SELECT * EXCLUDE (source_file) FROM ({DUMP_WORKS})
    UNION ALL BY NAME SELECT * EXCLUDE (harvest_id) FROM ({BACKFILL_WORKS})
    UNION ALL BY NAME FROM (
        WITH RECURSIVE {feeds.OFFSET_WALK}
        SELECT update_date, {feeds.work_columns("daily")} FROM {feeds.records("visited")} WHERE doi IS NOT NULL
    )
)
SELECT doi, title, authors, abstract, creation_date, update_date,
    if(doi = '', 1, count(*) OVER (PARTITION BY doi)) AS n_deliveries
FROM delivered
QUALIFY doi = '' OR row_number() OVER (
    PARTITION BY doi ORDER BY update_date DESC NULLS LAST, title, authors, abstract, creation_date NULLS FIRST
) = 1"""
