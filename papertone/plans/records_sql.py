"""DuckDB reference SQL for the queries on parsed records."""

from papertone.plans import feeds_sql as feeds


def _normalize_query(feed: str) -> str:
    condition = "true" if feed == "dump" else "doi IS NOT NULL"
    return f"SELECT record_id, feed, update_date, {feeds.work_columns(feed)} FROM landed_records WHERE {condition}"


NORMALIZED_DUMP = _normalize_query("dump")
NORMALIZED_BACKFILL = _normalize_query("backfill")
NORMALIZED_DAILY = _normalize_query("daily")
NORMALIZED_BY_FEED = " UNION ALL ".join(
    f"{_normalize_query(feed)} AND feed = '{feed}'"
    for feed in ("dump", "backfill", "daily")
)

FIRST_TITLES = f"SELECT record_id, {feeds.TITLE} AS title FROM landed_records"
AUTHOR_LINES = f"SELECT record_id, {feeds.AUTHORS} AS authors FROM landed_records"
STRIPPED_ABSTRACTS = (
    f"SELECT record_id, {feeds.STRIPPED_ABSTRACT} AS abstract FROM landed_records"
)
ABSTRACT_PARAGRAPHS = (
    f"SELECT record_id, {feeds.PARAGRAPHS} AS abstract FROM landed_records"
)

_FROM_TEXT = f"coalesce({feeds.DATE_FROM_TEXT}, '')"
_FROM_PARTS = f"coalesce(({feeds.DATE_FROM_PARTS})::VARCHAR, '')"
_FROM_ISO = f"coalesce(({feeds.DATE_FROM_ISO})::VARCHAR, '')"

DATES_FROM_TEXT = f"SELECT record_id, {_FROM_TEXT} AS creation_date FROM landed_records"
DATES_FROM_PARTS = (
    f"SELECT record_id, {_FROM_PARTS} AS creation_date FROM landed_records"
)
DATES_FROM_ISO = f"SELECT record_id, {_FROM_ISO} AS creation_date FROM landed_records"

RECORDS_BY_UPDATE_DAY = """
SELECT 'closed' AS selection, record_id, feed, update_date, doi FROM landed_records
WHERE update_date BETWEEN '2021-07-01' AND '2024-07-15'
UNION ALL SELECT 'open', record_id, feed, update_date, doi FROM landed_records WHERE update_date >= '2024-07-01'"""

ABSTRACTS_BY_BOTH_RULES = f"""
SELECT record_id, {feeds.STRIPPED_ABSTRACT} AS stripped, {feeds.PARAGRAPHS} AS paragraphs,
    CASE WHEN stripped = paragraphs THEN 'same' WHEN paragraphs = '' THEN 'lost' ELSE 'differs' END AS verdict
FROM landed_records WHERE abstract <> ''"""

DATES_BY_ALL_RULES = f"""
SELECT record_id, {_FROM_TEXT} AS from_text, {_FROM_PARTS} AS from_parts, {_FROM_ISO} AS from_iso,
    from_text = from_parts AND from_parts = from_iso AS agree
FROM landed_records"""

MISSING_FIELDS = """
SELECT feed, coalesce(strftime(update_date, '%Y-%m'), 'none') AS update_month, count(*) AS n_records,
    count(*) FILTER (coalesce(doi, '') = '') AS no_doi,
    count(*) FILTER (coalesce(title[1], '') = '') AS no_title,
    count(*) FILTER (coalesce(len(author), 0) = 0) AS no_authors,
    count(*) FILTER (len([1 FOR a IN author IF coalesce(a.given, '') = '' OR coalesce(a.family, '') = '']) > 0)
        AS partial_names,
    count(*) FILTER (coalesce(abstract, '') = '') AS no_abstract,
    count(*) FILTER (coalesce(created.date_time, '') = '') AS no_date_time,
    count(*) FILTER (coalesce(list_count(created.date_parts[1][1:3]), 0) < 3) AS no_date_parts
FROM landed_records GROUP BY ALL"""

ITEM_KEYS = f"""
WITH {feeds.ALL_RESPONSES},
all_items AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS n_items FROM (
        SELECT feed, unnest(items) AS item FROM all_responses
        UNION ALL SELECT 'dump', unnest(items) FROM {feeds.dump_files()}
    )
)
SELECT feed, item_key, count(*) AS n_present, count(*) FILTER (json_type(item, '/' || item_key) = 'NULL') AS n_null,
    n_items - count(*) AS n_absent, item_key IN ('DOI', 'title', 'author', 'abstract', 'created') AS is_read
FROM (SELECT *, unnest(json_keys(item)) AS item_key FROM all_items) GROUP BY feed, item_key, n_items"""
