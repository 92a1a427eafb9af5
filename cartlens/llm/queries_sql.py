"""Simple DuckDB reference SQL for the corpus queries with exact results. Used by the tests."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATES = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_WORDS.format(_LOWERED)} AS w FROM documents),
starts AS (SELECT *, unnest(range(1, greatest(len(w) - 3, 2))) AS i FROM words WHERE len(w) > 0),
shingles AS (SELECT DISTINCT doc_id, array_to_string(w[i:i + 4], ' ') AS shingle FROM starts),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT one, other FROM shared s
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * s.n >= 85 * (a.n + b.n - s.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.one = r.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(first_id, page_id) END AS refers_to
    FROM (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads))
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""

BENCHMARK_OVERLAP = f"""
WITH
docs AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS w FROM benchmark),
windows AS (
    SELECT item_id, least(len(w), 13) AS n, array_to_string(w[i:i + 12], ' ') AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 11, 2))) AS i FROM items WHERE len(w) > 0)),
passages AS (
    SELECT doc_id, i, array_to_string(w[i:i + n - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(w) - n + 2)) AS i
          FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM docs))),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY 1)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
