"""DuckDB reference SQL for the reader and writer queries."""

from papertone.plans import feeds_sql as feeds
from papertone.plans.shared_sql import try_parse_date

RAW_DUMP_ITEMS = f"""
SELECT source_file, item_no, doi, abstract, created.date_time, to_json(title)::VARCHAR AS title,
    to_json(author)::VARCHAR AS author, to_json(created.date_parts)::VARCHAR AS date_parts
FROM {feeds.records(feeds.dump_files())}"""

STORED_WORKS = "SELECT * FROM stored_works"

APPENDED_STORE = f"""
SELECT * FROM stored_works
UNION ALL SELECT {feeds.work_columns("backfill")}, update_date, feed FROM landed_records WHERE doi IS NOT NULL"""

EXPORTED_WORKS = f"""
SELECT coalesce(doi, '') AS doi, coalesce(title, '') AS title, coalesce(authors, '') AS authors,
    coalesce(abstract, '') AS abstract, {try_parse_date("creation_date")} AS creation_date
FROM stored_works"""
