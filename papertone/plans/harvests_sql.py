"""DuckDB reference SQL for the harvest audits. Pagination is replayed one page at a time."""

from papertone.plans import feeds_sql as feeds

CURSOR_ENDINGS = f"""
WITH RECURSIVE {feeds.cursor_walk()},
last_pages AS (
    SELECT *, sum(len(items)) OVER (PARTITION BY harvest_id) AS n_all_items FROM chain
    QUALIFY page_no = max(page_no) OVER (PARTITION BY harvest_id)
),
harvests AS (
    SELECT harvest_id, count(DISTINCT page_cursor) FILTER (is_page) AS n_pages,
        count(*) FILTER (NOT is_page) AS n_failed
    FROM {feeds.responses("cursor_pages")} GROUP BY harvest_id
)
SELECT harvest_id,
    CASE WHEN page_no IS NULL THEN 'broken' WHEN len(items) = 0 THEN 'empty_page'
        WHEN next_cursor IS NULL THEN 'no_cursor' WHEN list_contains(seen, next_cursor) THEN 'loop'
        ELSE 'broken' END AS ending,
    coalesce(page_no, 0) AS n_visited, n_pages - n_visited AS n_unreached, n_failed,
    coalesce(n_all_items, 0)::BIGINT AS n_items,
    CASE WHEN ending = 'broken' THEN coalesce(next_cursor, '*') END AS missing_cursor
FROM harvests LEFT JOIN last_pages USING (harvest_id)"""

OFFSET_RUNS = f"""
WITH RECURSIVE {feeds.OFFSET_WALK},
by_page AS (
    SELECT run_id, count(*) AS n_pages, arg_min(stated, page_offset) AS first_total,
        arg_max(stated, page_offset) AS last_total
    FROM visited GROUP BY run_id
),
by_item AS (
    SELECT run_id, count(*) AS n_all, count(nullif(doi, '')) AS n_named, count(DISTINCT nullif(doi, '')) AS n_distinct
    FROM {feeds.records("visited")} GROUP BY run_id
)
SELECT run_id, coalesce(n_pages, 0) AS n_visited, missing_offset, first_total, last_total,
    coalesce(n_all, 0) AS n_items, coalesce(n_distinct, 0) AS n_dois, coalesce(n_named - n_distinct, 0) AS n_repeats
FROM run_ends LEFT JOIN by_page USING (run_id) LEFT JOIN by_item USING (run_id)"""

CATCH_UP_DAYS = f"""
WITH RECURSIVE {feeds.OFFSET_WALK},
runs AS (
    SELECT * FROM run_ends JOIN (SELECT run_id, min(update_date) AS update_date FROM offset_pages GROUP BY run_id)
    USING (run_id)
),
days AS (
    SELECT update_date, count(run_id) AS n_runs, count(run_id) FILTER (missing_offset IS NULL) AS n_complete
    FROM (SELECT unnest(generate_series(DATE '2024-06-01', DATE '2024-09-30', INTERVAL 1 DAY))::DATE AS update_date)
    LEFT JOIN runs USING (update_date) GROUP BY update_date
)
SELECT *, CASE WHEN n_runs = 0 THEN 'skipped' WHEN n_complete > 0 THEN 'complete' ELSE 'unfinished' END AS status,
    CASE WHEN n_complete = 0 THEN (
        SELECT coalesce(max(e.update_date), DATE '2024-06-01') FROM days e
        WHERE e.n_complete > 0 AND e.update_date < days.update_date
    ) END AS fetch_since
FROM days"""
