"""DuckDB SQL fragments for the raw feeds: response parsing, pagination and normalization rules."""

from papertone.plans.shared_sql import try_parse_date

TITLE = "coalesce(title[1], '')"
AUTHORS = "coalesce(array_to_string([concat(a.given, ' ', a.family) FOR a IN author], ', '), '')"

_SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
STRIPPED_ABSTRACT = f"""regexp_replace(
    regexp_replace(regexp_replace(coalesce(abstract, ''), '<jats:[^>]*>', '', 'g'), '</jats:[^>]*>', '', 'g'),
    '^{_SPACE}+|{_SPACE}+$', '', 'g')"""
PARAGRAPHS = "coalesce(array_to_string(regexp_extract_all(abstract, '(?s)<jats:p>(.*?)</jats:p>', 1), chr(10)), '')"

DATE_FROM_TEXT = r"regexp_extract(created.date_time, '\d{4}-\d\d-\d\d')"
DATE_FROM_PARTS = """CASE WHEN created.date_parts[1][1] BETWEEN 1 AND 9999
    THEN try(make_date(created.date_parts[1][1], created.date_parts[1][2], created.date_parts[1][3])) END"""
DATE_FROM_ISO = f"""CASE WHEN try_cast(created.date_time AS TIMESTAMP) IS NOT NULL
    THEN {try_parse_date("left(created.date_time, 10)")} END"""

_RULES = {
    "dump": (STRIPPED_ABSTRACT, try_parse_date(DATE_FROM_TEXT)),
    "backfill": (STRIPPED_ABSTRACT, DATE_FROM_PARTS),
    "daily": (PARAGRAPHS, DATE_FROM_ISO),
}


def work_columns(feed: str) -> str:
    """Build the select list for the five normalized work columns, using the given feed's rules."""
    abstract_expr, date_expr = _RULES[feed]
    return (
        f"coalesce(doi, '') AS doi, {TITLE} AS title, {AUTHORS} AS authors, "
        f"{abstract_expr} AS abstract, {date_expr} AS creation_date"
    )


def records(source: str) -> str:
    """Build a subquery that explodes the source's `items` array into one parsed record per element."""
    return f"""(
    SELECT * EXCLUDE (item), item ->> 'DOI' AS doi, item ->> 'abstract' AS abstract,
        from_json(item -> 'title', '["VARCHAR"]') AS title,
        from_json(item -> 'author', '[{{"given": "VARCHAR", "family": "VARCHAR"}}]') AS author,
        {{'date_time': item -> 'created' ->> 'date-time',
          'date_parts': from_json(item -> 'created' -> 'date-parts', '[["INT"]]')}} AS created
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no FROM {source})
)"""


def dump_files(table: str = "dump_files") -> str:
    """Build a subquery that selects the top-level JSON dump files and extracts their `items`."""
    return f"""(
    SELECT file_name, file_name[:-6] AS source_file, document IS NOT NULL AS is_json,
        CASE WHEN json_type(document, '$.items') = 'ARRAY' THEN json_extract(document, '$.items[*]') END AS items
    FROM (SELECT file_name, CASE WHEN json_valid(body) THEN body END AS document FROM {table})
    WHERE file_name LIKE '%.json' AND file_name NOT LIKE '%/%'
)"""


def responses(table: str) -> str:
    """Build a subquery of deduplicated responses with their message fields and an `is_page` validity flag."""
    return f"""(
    SELECT * EXCLUDE (body, document), document IS NOT NULL AS is_page,
        coalesce(json_extract(document, '$.message.items[*]'), []) AS items,
        document ->> '$.message."next-cursor"' AS next_cursor,
        (document ->> '$.message."total-results"')::BIGINT AS stated
    FROM (SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document FROM {table})
)"""


ALL_RESPONSES = f"""
all_responses AS (
    SELECT 'backfill' AS feed, * FROM {responses("cursor_pages")}
    UNION ALL BY NAME SELECT 'daily' AS feed, * FROM {responses("offset_pages")}
)"""


def cursor_walk(condition: str = "true") -> str:
    """Build the `links` (one page per cursor) and `chain` (pages visited per harvest) CTEs. Requires WITH RECURSIVE."""
    return f"""
links AS MATERIALIZED (
    SELECT * FROM {responses("cursor_pages")} WHERE is_page AND {condition}
    QUALIFY row_number() OVER (PARTITION BY harvest_id, page_cursor ORDER BY response_id) = 1
),
cursor_steps AS (
    SELECT harvest_id, response_id, next_cursor, len(items) AS n_items, [page_cursor] AS seen
    FROM links WHERE page_cursor = '*'
    UNION ALL
    SELECT l.harvest_id, l.response_id, l.next_cursor, len(l.items), list_append(s.seen, l.page_cursor)
    FROM cursor_steps s JOIN links l ON l.harvest_id = s.harvest_id AND l.page_cursor = s.next_cursor
    WHERE s.n_items > 0 AND NOT list_contains(s.seen, l.page_cursor)
),
chain AS (SELECT links.*, seen, len(seen) AS page_no FROM cursor_steps JOIN links USING (response_id))"""


OFFSET_WALK = f"""
offsets AS MATERIALIZED (
    SELECT * FROM {responses("offset_pages")} WHERE is_page
    QUALIFY row_number() OVER (PARTITION BY run_id, page_offset ORDER BY response_id) = 1
),
offset_steps AS (
    SELECT DISTINCT run_id, NULL::BIGINT AS response_id, 0 AS next_offset, 1::BIGINT AS total FROM offset_pages
    UNION ALL
    SELECT s.run_id, p.response_id, s.next_offset + 20, coalesce(p.stated, s.total)
    FROM offset_steps s JOIN offsets p ON p.run_id = s.run_id AND p.page_offset = s.next_offset
    WHERE s.next_offset < s.total
),
visited AS (SELECT offsets.* FROM offset_steps JOIN offsets USING (response_id)),
run_ends AS (
    SELECT run_id, CASE WHEN next_offset < total THEN next_offset END AS missing_offset FROM offset_steps
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY next_offset DESC) = 1
)"""
