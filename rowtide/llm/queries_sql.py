"""Independent, brute-force DuckDB reference queries for the corpus jobs' expected results."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start : start + 4], ' ')
        FOR start IN generate_series(1, greatest(1, len(words) - 4))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n_shingles, min(member) AS component_id, min(member) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""

URL_RULE_MATCHES = """
WITH rules (verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       arg_max(domain || prefix, length(domain || prefix)) AS rule,
       arg_max(verdict, length(domain || prefix)) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""
