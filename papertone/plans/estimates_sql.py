"""DuckDB reference SQL for the exact results that the approximate queries are validated against."""

from papertone.plans.shared_sql import matches, scored, texts

EXACT_DISTINCT_COUNTS = f"""
WITH {texts()},
periods AS (
    SELECT id, doi, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period
    FROM texts WHERE day IS NOT NULL
)
SELECT period, count(DISTINCT id) AS n_rows, count(DISTINCT nullif(doi, '')) AS n_dois, count(DISTINCT word) AS n_words
FROM periods LEFT JOIN occurrences USING (id) GROUP BY period"""

SCORES_BY_MONTH = f"""
WITH {scored()}
SELECT date_trunc('month', day)::DATE AS creation_month, list(score) AS scores
FROM scored WHERE day IS NOT NULL AND words <> [] GROUP BY ALL"""

MATCHING_SCORES_BY_YEAR = f"""
WITH {scored()}
SELECT year(day) AS creation_year, list(score) AS scores FROM scored WHERE {matches(end="2024-06-30")} GROUP BY ALL"""

LANDED_DOIS_IN_STORE = """
SELECT doi, count(*) AS n_records, doi IN (SELECT doi FROM stored_works WHERE doi <> '') AS is_stored
FROM landed_records WHERE doi <> '' GROUP BY doi"""
