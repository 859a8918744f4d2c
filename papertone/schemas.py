"""Explicit schemas for the input formats and tables. External data is never read with schema inference."""

_AUTHORS = "array<struct<given: string, family: string>>"

# A raw work, with the field names used by the JSON feeds.
ITEM_KEYS = ("DOI", "title", "author", "abstract", "created")
ITEM = (
    f"struct<DOI: string, title: array<string>, author: {_AUTHORS}, abstract: string, "
    "created: struct<`date-time`: string, `date-parts`: array<array<int>>>>"
)

# A parsed work: the fields of ITEM in the same order, renamed so that they need no quoting.
RECORD = (
    f"doi string, title array<string>, author {_AUTHORS}, abstract string, "
    "created struct<date_time: string, date_parts: array<array<int>>>"
)

# A flattened work. The append-only store and the CSV files hold the date as a YYYY-MM-DD string.
TEXT_COLUMNS = ("doi", "title", "authors", "abstract")
WORK_COLUMNS = (*TEXT_COLUMNS, "creation_date")
_TEXT_FIELDS = "doi string, title string, authors string, abstract string"
WORK = f"{_TEXT_FIELDS}, creation_date date"
WORK_AS_TEXT = f"{_TEXT_FIELDS}, creation_date string"

STORE_COLUMNS = (*WORK_COLUMNS, "update_date", "source_file")
_DELIVERY_FIELDS = "update_date date, source_file string"
STORE = f"{WORK_AS_TEXT}, {_DELIVERY_FIELDS}"
TYPED_STORE = f"{WORK}, {_DELIVERY_FIELDS}"

# Loads written by this library add lineage columns, which read as null for older files.
STORE_WITH_ORIGIN = (
    f"{STORE}, feed string, harvest_id bigint, response_id bigint, item_no int"
)

FILES = "file_name string, body string"
_RESPONSE_FIELDS = "fetched_at timestamp_ntz, http_status int, body string"
CURSOR_RESPONSES = f"response_id bigint, harvest_id bigint, update_date date, page_cursor string, {_RESPONSE_FIELDS}"
OFFSET_RESPONSES = f"response_id bigint, run_id bigint, update_date date, page_offset int, {_RESPONSE_FIELDS}"
REQUESTS = "request_id bigint, requested_at timestamp_ntz, flag int, keyword string, start_date string, end_date string"
LEXICON = "word string, weight int"
STOP_WORDS = "word string"

# Schemas of the tables in a data directory, each stored as NAME.parquet.
TABLES = {
    "stored_works": STORE,
    "landed_records": f"record_id bigint, feed string, update_date date, {RECORD}",
    "dump_files": FILES,
    "dump_reissues": FILES,
    "cursor_pages": CURSOR_RESPONSES,
    "offset_pages": OFFSET_RESPONSES,
    "csv_batches": "file_name string, update_date date, body string",
    "sentiment_labels": "doi string, label int",
    "lexicon": LEXICON,
    "stop_words": STOP_WORDS,
    "chart_requests": REQUESTS,
}
