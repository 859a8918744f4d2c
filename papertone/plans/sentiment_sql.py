"""DuckDB reference SQL defining the expected results of the sentiment queries."""

from papertone.plans.shared_sql import (
    LATEST,
    MEAN_SCORE,
    NOT_STOP_WORD,
    VALID_SERIES_REQUESTS,
    cloud,
    matches,
    try_parse_date,
    scored,
    texts,
    words,
)

_TITLE_AND_ABSTRACT = "concat(title, ' ', abstract)"
_DAILY = f"SELECT day AS creation_date, count(*) AS n_works, {MEAN_SCORE} AS sentiment FROM scored"
_MONTH = "date_trunc('month', day)::DATE"
_POSITION = "row_number() OVER (ORDER BY creation_date)::INT AS position"

DAILY_SERIES = f"WITH {scored()} {_DAILY} WHERE {matches()} GROUP BY day"

LABELLED_SERIES = f"""
SELECT *, if(sentiment >= 0, 'positive', 'negative') AS polarity, if(sentiment = 0, 0.01, sentiment) AS display_value
FROM ({DAILY_SERIES})"""

SORTED_SERIES = f"SELECT *, {_POSITION} FROM ({DAILY_SERIES})"

SENTIMENT_CHART = f"SELECT *, {_POSITION} FROM ({LABELLED_SERIES})"

ANSWER_LINES = f"""
WITH {scored()}, {VALID_SERIES_REQUESTS},
counts AS (SELECT word, count(*) AS frequency FROM occurrences WHERE {NOT_STOP_WORD} GROUP BY word)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY day)::INT AS line_no, day::VARCHAR AS label,
    sentiment AS value
FROM series
UNION ALL SELECT request_id, position, word, frequency
FROM chart_requests JOIN (SELECT *, 1 AS flag FROM ({cloud("counts")})) USING (flag)"""

WORKS_IN_RANGE = f"""
SELECT * FROM (SELECT * REPLACE ({try_parse_date("creation_date")} AS creation_date) FROM stored_works)
WHERE creation_date BETWEEN '2021-07-01' AND '2023-12-31'"""

WORKS_WITH_KEYWORD = (
    f"SELECT * FROM stored_works WHERE list_contains({words('abstract')}, 'climate')"
)

PHRASE_MENTIONS = f"""
WITH {texts(text=_TITLE_AND_ABSTRACT)}
SELECT doi, title, day AS creation_date, update_date,
    len([1 FOR pair IN list_zip(words, words[2:]) IF pair[1] = 'climate' AND pair[2] = 'change'])::INT AS n_mentions
FROM texts WHERE {matches("climate change")}"""

DATED_SCORES = f"WITH {scored()} SELECT doi, day AS creation_date, score FROM scored"

WORK_SCORES = f"""
WITH {scored()}
SELECT doi, update_date, source_file, len(words) AS n_words, coalesce(above, 0) AS n_positive,
    coalesce(below, 0) AS n_negative, score
FROM scored LEFT JOIN (
    SELECT id, count(*) FILTER (weight > 0) AS above, count(*) FILTER (weight < 0) AS below
    FROM occurrences JOIN lexicon USING (word) GROUP BY id
) USING (id)"""

SERIES_BY_GRAIN = f"""
WITH {scored()}
SELECT grain, date_trunc(grain, day)::DATE AS period_start, count(*) FILTER (score > 0) AS n_positive,
    count(*) FILTER (score = 0) AS n_zero, count(*) FILTER (score < 0) AS n_negative, {MEAN_SCORE} AS sentiment
FROM (
    SELECT day, score, unnest(['day', 'month', 'year']) AS grain FROM scored
    WHERE {matches("energy", "2002-01-01", "2024-06-30")}
) GROUP BY ALL"""

SERIES_OF_CURRENT_WORKS = f"""
WITH {LATEST}, {scored("current_works", _TITLE_AND_ABSTRACT)}
{_DAILY} WHERE {matches("neural network", end="2024-06-30")} GROUP BY day"""

DAILY_WORD_SENTIMENT = f"""
WITH {scored()}
SELECT word, day AS creation_date, count(*) AS n_works, sum(score)::BIGINT AS score_sum, {MEAN_SCORE} AS sentiment
FROM (SELECT day, score, unnest(list_distinct(words)) AS word FROM scored WHERE day IS NOT NULL) GROUP BY ALL"""

MOVING_MEAN = f"""
WITH {scored()},
found AS (SELECT day, score FROM scored WHERE {matches("vaccine")}),
days AS (SELECT unnest(generate_series(DATE '2021-07-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS creation_date)
SELECT creation_date, count(score) FILTER (day = creation_date) AS n_works,
    avg(score) FILTER (day = creation_date) AS sentiment, count(score) AS n_works_28d, avg(score) AS sentiment_28d
FROM days LEFT JOIN found ON day BETWEEN creation_date - 27 AND creation_date GROUP BY creation_date"""

KEYWORD_SHARES = f"""
WITH {scored()},
tested AS (
    SELECT {_MONTH} AS creation_month, score, len(words) AS n_words, keyword, list_contains(words, keyword) AS hit
    FROM (SELECT *, unnest(['climate', 'energy', 'network', 'vaccine']) AS keyword FROM scored)
    WHERE day BETWEEN '2021-07-01' AND '2024-06-30'
)
SELECT keyword, creation_month, count(*) AS n_works, count(*) FILTER (hit) AS n_matching, n_matching / n_works AS share,
    avg(score) FILTER (hit) AS keyword_sentiment, avg(score) FILTER (NOT hit AND n_words > 0) AS other_sentiment
FROM tested GROUP BY keyword, creation_month"""

RESTATED_DAYS = f"""
WITH {scored()}
SELECT day AS creation_date, count(*) FILTER (NOT late) AS n_before, avg(score) FILTER (NOT late) AS sentiment_before,
    count(*) AS n_after, avg(score) AS sentiment_after,
    coalesce((sentiment_before < 0) <> (sentiment_after < 0), false) AS flipped
FROM (SELECT *, coalesce(update_date > '2023-06-30', false) AS late FROM scored)
WHERE {matches(end="2023-06-30")} GROUP BY day HAVING bool_or(late)"""

MONTHLY_EXTREMES = f"""
WITH {LATEST}, {scored("latest")}
SELECT {_MONTH} AS creation_month, if(score > 0, 'positive', 'negative') AS side,
    row_number() OVER (PARTITION BY creation_month, side ORDER BY abs(score) DESC, doi)::INT AS position,
    doi, title, score
FROM scored WHERE score <> 0 AND {matches()} QUALIFY position <= 3"""

WORD_CONTRIBUTIONS = f"""
WITH {texts()},
found AS (SELECT id, count(*) OVER (PARTITION BY year(day)) AS n_in_year FROM texts WHERE {matches()})
SELECT year(day)::INT AS creation_year, word, count(*) AS n_occurrences, count(DISTINCT id) AS n_works,
    sum(weight)::DOUBLE / min(n_in_year) AS contribution
FROM occurrences JOIN found USING (id) JOIN lexicon USING (word) WHERE weight <> 0 GROUP BY ALL"""

EXTREME_WORDS = f"""
WITH {scored()},
candidates AS (
    SELECT word, count(*) AS n_works, {MEAN_SCORE} AS sentiment
    FROM (SELECT score, unnest(list_distinct(words)) AS word FROM scored)
    WHERE {NOT_STOP_WORD} AND word NOT IN (SELECT word FROM lexicon) GROUP BY word HAVING n_works >= 20
)
SELECT * FROM (
    SELECT 'highest' AS side, row_number() OVER (ORDER BY sentiment DESC, word)::INT AS position, * FROM candidates
    UNION ALL SELECT 'lowest', row_number() OVER (ORDER BY sentiment, word)::INT, * FROM candidates
) WHERE position <= 50"""

REGISTRANT_SHARES = f"""
WITH {scored()}
SELECT {_MONTH} AS creation_month, if(contains(doi, '/'), split_part(doi, '/', 1), 'unknown') AS prefix,
    count(*) AS n_works, count(*) / sum(count(*)) OVER (PARTITION BY creation_month) AS share, {MEAN_SCORE} AS sentiment
FROM scored WHERE {matches()} GROUP BY creation_month, prefix"""

AUTHOR_SCORES = f"""
WITH {LATEST}, {scored("latest")}
SELECT author, count(*) AS n_works, {MEAN_SCORE} AS sentiment
FROM (
    SELECT DISTINCT id, score, trim(unnest(string_split(authors, ', ')), ' ') AS author FROM scored
    WHERE list_contains(words, 'climate')
) WHERE author <> '' GROUP BY author"""
