"""DuckDB reference SQL defining the expected results of the store maintenance jobs and reports."""

from papertone.plans.feeds_sql import work_columns
from papertone.plans.shared_sql import LATEST, try_parse_date

_DAY = try_parse_date("creation_date")
_BY_CONTENT = "title NULLS FIRST, authors NULLS FIRST, abstract NULLS FIRST, creation_date NULLS FIRST"

CURRENT_WORKS = (
    f"WITH {LATEST} SELECT * REPLACE ({_DAY} AS creation_date) FROM current_works"
)

MERGED_WORKS = f"""
WITH {LATEST},
both_sides AS (
    SELECT NULL AS record_id, update_date, doi, title, authors, abstract, {_DAY} AS creation_date FROM latest
    UNION ALL SELECT record_id, update_date, {work_columns("backfill")} FROM landed_records
    WHERE feed = 'backfill' AND doi <> ''
)
SELECT doi,
    CASE WHEN record_id IS NULL THEN 'kept' WHEN doi IN (SELECT doi FROM latest) THEN 'updated' ELSE 'inserted' END
        AS action,
    update_date, title, authors, abstract, creation_date
FROM both_sides
QUALIFY row_number() OVER (PARTITION BY doi ORDER BY update_date DESC NULLS LAST, record_id DESC NULLS LAST) = 1"""

MONTHLY_CONTROL_TOTALS = f"""
SELECT coalesce(strftime(day, '%Y-%m'), 'unknown') AS creation_month, count(*) AS n_rows,
    count(DISTINCT nullif(doi, '')) AS n_dois, count(DISTINCT source_file) AS n_batches,
    coalesce(sum(length(abstract)), 0)::BIGINT AS abstract_chars, min(day) AS first_day, max(day) AS last_day
FROM (SELECT *, {_DAY} AS day FROM stored_works) GROUP BY ALL"""

VERSION_HISTORY = f"""
WITH kept AS (
    SELECT * FROM stored_works WHERE doi <> ''
    QUALIFY row_number() OVER (PARTITION BY doi, update_date ORDER BY {_BY_CONTENT}) = 1
),
compared AS (
    SELECT doi, update_date, row_number() OVER deliveries AS place,
        CASE WHEN row_number() OVER deliveries = 1 THEN '' ELSE concat_ws(',',
            CASE WHEN title IS DISTINCT FROM lag(title) OVER deliveries THEN 'title' END,
            CASE WHEN authors IS DISTINCT FROM lag(authors) OVER deliveries THEN 'authors' END,
            CASE WHEN abstract IS DISTINCT FROM lag(abstract) OVER deliveries THEN 'abstract' END,
            CASE WHEN creation_date IS DISTINCT FROM lag(creation_date) OVER deliveries THEN 'creation_date' END
        ) END AS changed
    FROM kept WINDOW deliveries AS (PARTITION BY doi ORDER BY update_date NULLS FIRST)
),
versions AS (
    SELECT doi, version_no, first(update_date ORDER BY place) AS valid_from, count(*) AS n_deliveries,
        first(changed ORDER BY place) AS changed
    FROM (SELECT *, 1 + count(nullif(changed, '')) OVER (PARTITION BY doi ORDER BY place) AS version_no FROM compared)
    GROUP BY doi, version_no
)
SELECT doi, version_no::INT AS version_no, valid_from,
    lead(valid_from) OVER (PARTITION BY doi ORDER BY version_no) AS valid_to, n_deliveries, changed
FROM versions"""

BATCH_COUNTS = """
SELECT source_file, max(update_date) AS update_date, count(*) AS n_records,
    count(*) FILTER (coalesce(doi, '') = '') AS n_without_doi, count(DISTINCT nullif(doi, '')) AS n_dois,
    count(*) FILTER (doi <> '' AND arrival = 1) AS n_new_dois
FROM (
    SELECT *, row_number() OVER (PARTITION BY doi ORDER BY update_date NULLS FIRST, source_file) AS arrival
    FROM stored_works
) GROUP BY source_file"""

LOAD_PREVIEWS = f"""
SELECT coalesce(update_date::VARCHAR, 'dump') AS load_day,
    row_number() OVER (PARTITION BY update_date ORDER BY doi NULLS FIRST, {_BY_CONTENT})::INT AS position,
    doi, title, authors, abstract, creation_date
FROM stored_works QUALIFY position <= 20"""

SHARED_DOIS = """
WITH stored AS (SELECT doi, count(*) AS n_stored FROM stored_works WHERE doi <> '' GROUP BY doi),
landed AS (
    SELECT doi, count(*) AS n_landed, list(feed) AS feeds FROM landed_records
    WHERE doi <> '' AND feed IN ('dump', 'backfill', 'daily') GROUP BY doi
)
SELECT n_stored IS NOT NULL AS in_store, coalesce(list_contains(feeds, 'dump'), false) AS in_dump,
    coalesce(list_contains(feeds, 'backfill'), false) AS in_backfill,
    coalesce(list_contains(feeds, 'daily'), false) AS in_daily, count(*) AS n_dois,
    coalesce(sum(n_stored), 0)::BIGINT AS n_stored_rows, coalesce(sum(n_landed), 0)::BIGINT AS n_landed_rows
FROM stored FULL JOIN landed USING (doi) GROUP BY ALL"""

ARRIVAL_LAGS = f"""
SELECT strftime(update_date, '%Y-%m') AS update_month, count(*) AS n_rows, count(*) FILTER (lag = 0) AS n_same_day,
    count(*) FILTER (lag < 0) AS n_negative, list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag,
    list_sort(list(lag))[(count(*) * 9 + 9) // 10] AS p90_lag, max(lag) AS max_lag,
    count(DISTINCT day) AS n_days_touched
FROM (SELECT update_date, {_DAY} AS day, (update_date - day)::INT AS lag FROM stored_works)
WHERE lag IS NOT NULL GROUP BY ALL"""

RESIDUAL_MARKUP = """
WITH fields AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM (
        SELECT 'title' AS field, title AS text FROM stored_works UNION ALL SELECT 'abstract', abstract FROM stored_works
    )
)
SELECT field, kind, lower(found) AS name, count(*) AS n_occurrences, count(DISTINCT id) AS n_works
FROM (
    SELECT id, field, 'tag' AS kind, unnest(regexp_extract_all(text, '</?([A-Za-z][A-Za-z0-9:-]*)', 1)) AS found
    FROM fields UNION ALL
    SELECT id, field, 'entity', unnest(regexp_extract_all(text, '&(#?[A-Za-z0-9]+);', 1)) FROM fields
) GROUP BY ALL"""

DOI_VARIANTS = """
SELECT lower(trim(doi, ' ')) AS plain_doi, count(*) AS n_spellings, sum(n)::BIGINT AS n_rows,
    first(doi ORDER BY n DESC, doi) AS usual_spelling
FROM (SELECT doi, count(*) AS n FROM stored_works WHERE doi <> '' GROUP BY doi) GROUP BY 1 HAVING count(*) > 1"""
