"""Simple DuckDB reference queries that define the expected results of the corpus jobs."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split),
windows AS (
    SELECT doc_id, n, string_agg(word, ' ') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35),
removed AS (
    SELECT doc_id, unnest(range(n, n + 35)) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY n) AS kept_text
    FROM words ANTI JOIN removed USING (doc_id, n) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

NEAR_DEDUP = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS} AS words
    FROM (SELECT doc_id, translate(text, {_LOWER}) AS text FROM documents)),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY n = 1 OR count(*) OVER ahead = 5),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size"""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

URL_FILTER = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
