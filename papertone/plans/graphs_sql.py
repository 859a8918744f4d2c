"""DuckDB reference SQL for the graph queries."""

from papertone.plans.shared_sql import NOT_STOP_WORD, texts


def _rank_step(step: int) -> str:
    return f"""
rank_{step} AS MATERIALIZED (
    SELECT b AS word, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(centrality * weight / strength) AS centrality
    FROM links JOIN rank_{step - 1} r ON r.word = a JOIN nodes n ON n.word = a GROUP BY b
)"""


WORD_CENTRALITY = f"""
WITH {texts()},
pairs AS (
    SELECT * FROM (SELECT unnest(words) AS a, unnest(words[2:]) AS b FROM texts)
    WHERE a <> b AND a NOT IN (SELECT word FROM stop_words) AND b NOT IN (SELECT word FROM stop_words)
),
links AS MATERIALIZED (
    SELECT a, b, count(*) AS weight FROM (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs) GROUP BY ALL
),
nodes AS MATERIALIZED (
    SELECT a AS word, count(*) AS n_neighbours, sum(weight)::BIGINT AS strength FROM links GROUP BY a
),
rank_0 AS (SELECT word, 1 / count(*) OVER () AS centrality FROM nodes),
{",".join(_rank_step(step) for step in range(1, 11))}
SELECT * FROM nodes JOIN rank_10 USING (word)"""


def _propagation_step(step: int) -> str:
    return f"""
values_{step} AS MATERIALIZED (
    SELECT word, weight, count(*) AS n_works,
        if(weight IS NULL, avg(positive), greatest(weight, 0)) AS positive,
        if(weight IS NULL, avg(negative), greatest(-weight, 0)) AS negative
    FROM members JOIN (
        SELECT id, avg(positive) AS positive, avg(negative) AS negative
        FROM members JOIN values_{step - 1} USING (word) GROUP BY id
    ) USING (id) GROUP BY word, weight
)"""


PROPAGATED_WEIGHTS = f"""
WITH {texts()},
members AS MATERIALIZED (
    SELECT DISTINCT id, word, weight FROM occurrences LEFT JOIN lexicon USING (word) WHERE {NOT_STOP_WORD}
),
values_0 AS (SELECT DISTINCT word, greatest(weight, 0) AS positive, greatest(-weight, 0) AS negative FROM members),
{",".join(_propagation_step(step) for step in range(1, 6))}
SELECT word, n_works, positive, negative FROM values_5 WHERE weight IS NULL AND n_works >= 5"""

AUTHOR_GROUPS = """
WITH RECURSIVE listed AS MATERIALIZED (
    SELECT DISTINCT record_id, lower(trim(a.given, ' ') || ' ' || trim(a.family, ' ')) AS author
    FROM (SELECT record_id, unnest(author) AS a FROM landed_records)
    WHERE trim(a.given, ' ') <> '' AND trim(a.family, ' ') <> ''
),
labels(author, group_name) USING KEY (author) AS (
    SELECT DISTINCT author, author FROM listed
    UNION ALL
    SELECT listed.author, min(offer.group_name)
    FROM (SELECT record_id, min(group_name) AS group_name FROM labels JOIN listed USING (author) GROUP BY ALL) offer
    JOIN listed USING (record_id) JOIN recurring.labels held ON held.author = listed.author
    WHERE offer.group_name < held.group_name GROUP BY listed.author
)
SELECT author, n_records, group_name, count(*) OVER (PARTITION BY group_name) AS group_size
FROM labels JOIN (SELECT author, count(*) AS n_records FROM listed GROUP BY author) USING (author)"""
