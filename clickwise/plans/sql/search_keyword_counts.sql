-- Searches and searching users per keyword, ignoring case and surrounding white space.
-- DuckDB lower-cases a few letters differently from Unicode's full mapping (final sigma,
-- dotted capital I), so keywords holding them may differ from the Spark result.
WITH d AS (
    SELECT DISTINCT * FROM visit_actions WHERE search_keyword IS NOT NULL AND search_keyword <> 'null'
), k AS (
    SELECT lower(regexp_replace(search_keyword, '^[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS keyword, user_id
    FROM d
)
SELECT keyword, CAST(count(*) AS BIGINT) AS search_count, CAST(count(DISTINCT user_id) AS BIGINT) AS user_count
FROM k WHERE keyword <> '' GROUP BY keyword
