"""DuckDB reference SQL that defines the expected results of the word queries."""

from papertone.plans.shared_sql import (
    LATEST,
    NOT_STOP_WORD,
    cloud,
    matches,
    texts,
    words,
)

_COUNTS = f"""{texts()},
counts AS (SELECT word, count(*) AS frequency FROM occurrences WHERE {NOT_STOP_WORD} GROUP BY word)"""
_WORDS_WITH_POSITIONS = "(SELECT *, unnest(words) AS word, generate_subscripts(words, 1)::INT AS place FROM texts)"
_N_WITH_WORDS = "(SELECT count(*) FROM texts WHERE len(words) > 0)"

WORD_POSITIONS = f"WITH {texts()} SELECT doi, source_file, place AS position, word FROM {_WORDS_WITH_POSITIONS}"

WORD_CLOUD = f"WITH {_COUNTS} {cloud('counts')}"

TOP_WORDS = f"SELECT * EXCLUDE (weight) FROM ({WORD_CLOUD})"

WORD_WEIGHTS = f"WITH {_COUNTS} SELECT *, sqrt(frequency) * 0.02 AS weight FROM counts"

FREQUENCIES_BY_FIELD = f"""
WITH {texts()}
SELECT word, count(*) FILTER (in_title) AS title_frequency, count(*) FILTER (NOT in_title) AS abstract_frequency,
    count(DISTINCT id) AS n_works
FROM (
    SELECT id, word, false AS in_title FROM occurrences UNION ALL SELECT id, unnest({words("title")}), true FROM texts
) WHERE {NOT_STOP_WORD} GROUP BY word"""


def _current_counts(harvest_filter: str, count_alias: str) -> str:
    latest_cte = LATEST.replace(
        "stored_works", f"(SELECT * FROM stored_works WHERE {harvest_filter})"
    )
    return f"""(
    WITH {latest_cte}, {texts("current_works")}
    SELECT word, count(*) AS {count_alias} FROM occurrences WHERE {NOT_STOP_WORD} GROUP BY word
)"""


RECOUNTED_WORDS = f"""
SELECT word, coalesce(earlier, 0) AS frequency_before, coalesce(later, 0) AS frequency,
    CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'deleted' WHEN earlier = later THEN 'kept'
        ELSE 'updated' END AS action
FROM {_current_counts("update_date IS NULL OR update_date <= '2023-12-31'", "earlier")}
FULL JOIN {_current_counts("true", "later")} USING (word)"""

WORD_INDEX = f"""
WITH {LATEST}, {texts("latest")}
SELECT word, doi, count(*)::INT AS n_occurrences, min(place) AS first_position, max(place) AS last_position
FROM {_WORDS_WITH_POSITIONS} GROUP BY word, doi"""

CURRENT_PHRASE_MENTIONS = f"""
WITH {LATEST}, {texts("latest")}
SELECT doi, count(*)::INT AS n_mentions FROM (SELECT doi, unnest(words) AS a, unnest(words[2:]) AS b FROM texts)
WHERE a = 'climate' AND b = 'change' GROUP BY doi"""

KEYWORD_CLOUD = f"""
WITH {texts()},
counts AS (
    SELECT word, count(*) FILTER (id IN (SELECT id FROM texts WHERE {matches()})) AS frequency,
        count(*) AS corpus_frequency
    FROM occurrences WHERE word <> 'climate' AND {NOT_STOP_WORD} GROUP BY word HAVING frequency > 0
) {cloud("counts")}"""

YEARLY_CLOUDS = f"""
WITH {texts()},
counts AS (
    SELECT year(day)::INT AS creation_year, word, count(*) AS frequency FROM occurrences
    WHERE day IS NOT NULL AND {NOT_STOP_WORD} GROUP BY ALL
)
SELECT *, frequency / sum(frequency) OVER (PARTITION BY creation_year) AS share, sqrt(frequency) * 0.02 AS weight,
    row_number() OVER (PARTITION BY creation_year ORDER BY frequency DESC, word)::INT AS position
FROM counts QUALIFY position <= 100"""

RISING_WORDS = f"""
WITH {texts()},
counts AS (
    SELECT word, count(DISTINCT id) FILTER (year(day) = 2022) AS n_before,
        count(DISTINCT id) FILTER (year(day) = 2023) AS n_after
    FROM occurrences WHERE {NOT_STOP_WORD} GROUP BY word HAVING n_after >= 5
)
SELECT *,
    (n_after + 1) / (n_before + 1) * (SELECT count(*) + 1 FROM texts WHERE year(day) = 2022)
        / (SELECT count(*) + 1 FROM texts WHERE year(day) = 2023) AS growth,
    row_number() OVER (ORDER BY (n_after + 1) / (n_before + 1) DESC, word)::INT AS position
FROM counts QUALIFY position <= 100"""

PHRASE_CLOUD = f"""
WITH {texts()},
counts AS (
    SELECT a || ' ' || b AS phrase, count(*) AS frequency, count(DISTINCT id) AS n_works
    FROM (SELECT id, unnest(words) AS a, unnest(words[2:]) AS b FROM texts)
    WHERE b IS NOT NULL AND a NOT IN (SELECT word FROM stop_words) AND b NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
) {cloud("counts", "phrase")}"""

CLOUD_PAIRS = f"""
WITH {_COUNTS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_works
    FROM (SELECT DISTINCT id, word FROM occurrences WHERE word IN (SELECT word FROM ({cloud("counts")})))
)
SELECT a.word AS word_a, b.word AS word_b, a.n_works AS n_a, b.n_works AS n_b, count(*) AS n_both,
    count(*) * {_N_WITH_WORDS} / (a.n_works * b.n_works) AS lift
FROM members a JOIN members b ON a.id = b.id AND a.word < b.word GROUP BY a.word, b.word, a.n_works, b.n_works"""

STOP_WORD_CANDIDATES = f"""
WITH {texts()}
SELECT word, count(DISTINCT id) AS n_works, count(*) AS frequency, count(DISTINCT id) / {_N_WITH_WORDS} AS share
FROM occurrences WHERE {NOT_STOP_WORD} GROUP BY word HAVING n_works * 20 >= {_N_WITH_WORDS}"""
