-- Pairs of different categories ordered together, over distinct orders.
WITH d AS (
    SELECT DISTINCT action_id, order_category_ids FROM visit_actions
    WHERE order_category_ids IS NOT NULL AND order_category_ids <> 'null'
), pieces AS (
    SELECT DISTINCT action_id, unnest(CASE WHEN regexp_replace(order_category_ids, ',+$', '') = '' AND order_category_ids <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(order_category_ids, ',+$', ''), ',') END) AS id FROM d
), kept AS (
    SELECT * FROM pieces WHERE id <> ''
)
SELECT a.id AS category_a, b.id AS category_b, CAST(count(*) AS BIGINT) AS order_count
FROM kept a JOIN kept b ON a.action_id = b.action_id AND a.id < b.id
GROUP BY 1, 2
