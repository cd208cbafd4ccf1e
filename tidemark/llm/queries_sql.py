"""DuckDB equivalents of the queries, or parts of queries, that can be expressed in SQL."""

EXACT_DEDUP = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER copies = 1 AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW copies AS (
    PARTITION BY content ORDER BY chars DESC, doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""

# The `license_labels` columns derived from the three base phrases.
BASE_LICENSE_PHRASES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(list_append(words, NULL)) AS word,
           unnest(range(len(words) + 1)) AS place
    FROM split
), labelled AS (
    SELECT *, CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
                   WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license'
                   THEN 'gpl' END AS label
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM labelled
GROUP BY doc_id, n_words
"""

# The rule-based match counts in `secret_spans`.
SECRET_RULE_COUNTS = r"""
SELECT doc_id,
       len(list_filter(regexp_extract_all(coalesce(text, ''),
           '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1),
           lambda value: length(value) >= 6)) AS n_assign,
       len(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]{16,}')) AS n_access,
       len(regexp_extract_all(coalesce(text, ''), '[0-9a-f]{24,}')) AS n_hex
FROM documents
"""
