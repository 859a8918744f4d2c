"""DuckDB SQL fragments shared by the reference queries. Constants hold reusable expressions and CTEs."""


def words(text: str) -> str:
    """Build an expression that tokenizes text into lowercase words."""
    return (
        rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{M}}\p{{N}}]+')"
    )


def try_parse_date(text: str) -> str:
    """Build an expression that parses a YYYY-MM-DD string as a date, or returns null if it is invalid."""
    return (
        rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001' "
        f"THEN try_cast({text} AS DATE) END"
    )


def has_phrase(tokens: str, phrase: str) -> str:
    """Build a predicate that checks whether a token list contains a phrase."""
    return f"contains(' ' || array_to_string({tokens}, ' ') || ' ', ' ' || {phrase} || ' ')"


def texts(source: str = "stored_works", text: str = "abstract") -> str:
    """Build the CTEs `texts` (works with `id`, `day` and `words`) and `occurrences` (one row per token)."""
    return f"""
texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, {try_parse_date("creation_date::VARCHAR")} AS day, {words(text)} AS words
    FROM {source}
),
occurrences AS (SELECT id, day, unnest(words) AS word FROM texts)"""


def scored(source: str = "stored_works", text: str = "abstract") -> str:
    """Build the CTEs from `texts()` plus `scored`, which adds each work's sentiment `score`."""
    return f"""{texts(source, text)},
scored AS (
    SELECT texts.*, coalesce(score, 0)::BIGINT AS score
    FROM texts LEFT JOIN (SELECT id, sum(weight) AS score FROM occurrences JOIN lexicon USING (word) GROUP BY id)
    USING (id)
)"""


def matches(
    keyword: str = "climate", start: str = "2021-07-01", end: str = "2023-12-31"
) -> str:
    """Build a predicate that filters works by keyword and creation date range."""
    return f"{has_phrase('words', repr(keyword))} AND day BETWEEN '{start}' AND '{end}'"


def cloud(counts_table: str, label_col: str = "word") -> str:
    """Build a query for the top 100 rows of `counts_table` by frequency, with display weights and ranks."""
    return f"""
SELECT *, sqrt(frequency) * 0.02 AS weight, row_number() OVER (ORDER BY frequency DESC, {label_col})::INT AS position
FROM {counts_table} QUALIFY position <= 100"""


MEAN_SCORE = "sum(score)::DOUBLE / count(*)"
NOT_STOP_WORD = "word NOT IN (SELECT word FROM stop_words)"

LATEST = """
latest AS (
    SELECT * FROM stored_works WHERE doi <> ''
    QUALIFY row_number() OVER (
        PARTITION BY doi
        ORDER BY update_date DESC NULLS LAST, title NULLS FIRST, authors NULLS FIRST, abstract NULLS FIRST,
            creation_date NULLS FIRST, source_file
    ) = 1
),
current_works AS (SELECT * FROM latest UNION ALL SELECT * FROM stored_works WHERE coalesce(doi, '') = '')"""

VALID_SERIES_REQUESTS = f"""
valid AS (
    SELECT * FROM (
        SELECT request_id, array_to_string({words("keyword")}, ' ') AS phrase,
            {try_parse_date("start_date")} AS first_day, {try_parse_date("end_date")} AS last_day
        FROM chart_requests WHERE flag = 0
    ) WHERE phrase <> '' AND first_day <= last_day
),
padded AS MATERIALIZED (SELECT day, score, ' ' || array_to_string(words, ' ') || ' ' AS text FROM scored),
series AS (
    SELECT request_id, phrase, first_day, last_day, day, count(*) AS n_works, {MEAN_SCORE} AS sentiment
    FROM valid JOIN padded ON day BETWEEN first_day AND last_day AND contains(text, ' ' || phrase || ' ')
    GROUP BY ALL
)"""
