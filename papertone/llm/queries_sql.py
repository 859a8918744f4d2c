"""DuckDB reference SQL for the corpus queries, where expressible. Uses all-pairs comparisons, so suits small tables only."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"

# Connected components. Requires WITH RECURSIVE and a symmetric edge list `links(a, b)`.
_COMPONENTS = """
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
components AS (SELECT a, min(b) AS smallest FROM reached GROUP BY a),
linked AS (SELECT a, any_value(smallest) AS smallest, count(*) AS n FROM links JOIN components USING (a) GROUP BY a)"""

TEXT_STATISTICS = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS body, {_WORDS.format("body")} AS words FROM documents),
runs AS (SELECT doc_id, place, words[place:place + 2] AS run FROM texts, unnest(range(1, len(words) - 1)) AS _(place)),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) AS _(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (SELECT *, [line FOR line IN split(body, chr(10)) IF len({_WORDS.format("line")}) > 0] AS lines FROM texts)
LEFT JOIN repeated USING (doc_id)"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT l.vec_id AS a, r.vec_id AS b FROM usable l, usable r
    WHERE a <> b AND CASE WHEN len(l.vector) = len(r.vector) THEN list_cosine_similarity(l.vector, r.vector) END >= 0.9
), {_COMPONENTS}
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN linked ON a = vec_id"""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SHINGLE_CLASSES = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[place:place + 2], ' ') FOR place IN range(1, greatest(len(words) - 1, 2))]) AS run
    FROM (SELECT doc_id, {_WORDS.format(_LOWERED)} AS words FROM documents) WHERE len(words) > 0
),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS n_shared FROM shingles l JOIN shingles r USING (run)
    WHERE a <> b GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * n_shared >= 90 * (l.size + r.size - n_shared)
), {_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id, coalesce(n, 0) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN linked ON a = doc_id"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)"""

SECRET_COUNTS = """
SELECT doc_id,
    len([1 FOR secret IN regexp_extract_all(
        body, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
    ) IF length(secret) >= 8]) AS n_assign,
    len([1 FOR secret IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(secret) >= 16]) AS n_access,
    len([1 FOR secret IN regexp_extract_all(body, '[0-9a-f]+') IF length(secret) >= 32]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)"""
