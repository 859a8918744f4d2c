"""DuckDB reference SQL for the model-independent results of the machine learning queries."""

from papertone.plans.shared_sql import (
    LATEST,
    MEAN_SCORE,
    NOT_STOP_WORD,
    matches,
    scored,
    texts,
)

LEARNED_WEIGHTS = f"""
WITH {LATEST},
labelled AS (
    SELECT * FROM latest JOIN (SELECT doi, sum(label) AS votes FROM sentiment_labels GROUP BY doi) USING (doi)
    WHERE votes <> 0
),
{texts("labelled")},
counts AS (
    SELECT word, count(*) FILTER (votes > 0) AS n_positive, count(*) FILTER (votes < 0) AS n_negative
    FROM (SELECT votes, unnest(list_distinct(words)) AS word FROM texts)
    WHERE {NOT_STOP_WORD} GROUP BY word HAVING count(*) >= 5
)
SELECT *,
    ln((n_positive + 1) * (SELECT count(*) + 2 FROM labelled WHERE votes < 0)
        / ((n_negative + 1) * (SELECT count(*) + 2 FROM labelled WHERE votes > 0))) AS weight
FROM counts"""

_LABELLED = f"""{LATEST}, {texts("latest")},
labelled AS (
    SELECT * FROM texts
    LEFT JOIN (SELECT doi, nullif(sign(sum(label)), 0)::INT AS label FROM sentiment_labels GROUP BY doi) USING (doi)
)"""

SPLITS_AND_LABELS = f"""
WITH {_LABELLED}
SELECT doi, CASE WHEN label IS NULL THEN 'unlabelled' WHEN day >= '2023-07-01' THEN 'test' ELSE 'train' END AS split,
    label
FROM labelled WHERE words <> []"""

MONTHLY_LABEL_MEANS = f"""
WITH {_LABELLED}
SELECT date_trunc('month', day)::DATE AS creation_month, count(*) AS n_works, avg(label) AS label_mean
FROM labelled WHERE {matches(end="2024-06-30")} GROUP BY ALL"""

CONTENT_WORDS = f"""
WITH {LATEST}, {texts("latest")}
SELECT doi, list(word) AS words FROM occurrences JOIN texts USING (id) WHERE {NOT_STOP_WORD} GROUP BY doi"""

LEXICON_AGREEMENT = f"""
WITH {LATEST}, {scored("latest")}
SELECT label, count(*) AS n_works, count(*) FILTER (sign(score) = label) AS n_agreeing,
    count(*) FILTER (score = 0) AS n_undecided, count(*) FILTER (sign(score) = -label) AS n_opposed,
    {MEAN_SCORE} AS sentiment
FROM scored JOIN (SELECT doi, sign(sum(label))::INT AS label FROM sentiment_labels GROUP BY doi) USING (doi)
WHERE label <> 0 GROUP BY label"""
