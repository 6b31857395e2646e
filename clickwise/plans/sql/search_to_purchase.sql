-- Searches per keyword followed by a click, an order or a payment before the session's next search.
-- DuckDB lower-cases a few letters differently from Unicode's full mapping.
WITH d AS (
    SELECT DISTINCT ON (action_id) * FROM visit_actions
), marked AS (
    SELECT *, search_keyword IS NOT NULL AND search_keyword <> 'null' AS is_search FROM d
), numbered AS (
    SELECT *, count(*) FILTER (WHERE is_search) OVER (
        PARTITION BY session_id ORDER BY action_time, action_id ROWS UNBOUNDED PRECEDING) AS nth
    FROM marked
), followups AS (
    SELECT session_id, nth, max(CASE WHEN is_search THEN search_keyword END) AS raw,
        coalesce(bool_or(click_category_id <> -1), false) AS clicked,
        coalesce(bool_or(order_category_ids <> 'null'), false) AS ordered,
        coalesce(bool_or(pay_category_ids <> 'null'), false) AS paid
    FROM numbered WHERE nth > 0 GROUP BY session_id, nth
), keyed AS (
    SELECT lower(regexp_replace(raw, '^[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS keyword, *
    FROM followups
)
SELECT keyword, count(*) AS searches, count(*) FILTER (WHERE clicked) AS clicked,
    count(*) FILTER (WHERE ordered) AS ordered, count(*) FILTER (WHERE paid) AS paid,
    count(*) FILTER (WHERE paid) / count(*) AS purchase_rate
FROM keyed WHERE keyword <> '' GROUP BY keyword
