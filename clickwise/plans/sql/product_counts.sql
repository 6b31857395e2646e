-- Click, order and payment counts per product text, independent counting, with names.
WITH pieces AS (
    SELECT 'click' AS behavior, [CAST(click_product_id AS VARCHAR)] AS ids FROM visit_actions
    WHERE click_product_id IS NOT NULL AND click_product_id <> -1
    UNION ALL
    SELECT 'order', CASE WHEN regexp_replace(order_product_ids, ',+$', '') = '' AND order_product_ids <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(order_product_ids, ',+$', ''), ',') END FROM visit_actions
    WHERE order_product_ids IS NOT NULL AND order_product_ids <> 'null'
    UNION ALL
    SELECT 'payment', CASE WHEN regexp_replace(pay_product_ids, ',+$', '') = '' AND pay_product_ids <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(pay_product_ids, ',+$', ''), ',') END FROM visit_actions
    WHERE pay_product_ids IS NOT NULL AND pay_product_ids <> 'null'
), m AS (
    SELECT behavior, unnest(ids) AS product_id FROM pieces
), c AS (
    SELECT product_id, CAST(count(*) FILTER (WHERE behavior = 'click') AS BIGINT) AS click_count,
        CAST(count(*) FILTER (WHERE behavior = 'order') AS BIGINT) AS order_count,
        CAST(count(*) FILTER (WHERE behavior = 'payment') AS BIGINT) AS pay_count
    FROM m GROUP BY product_id
)
SELECT c.product_id, p.product_name, c.click_count, c.order_count, c.pay_count
FROM c LEFT JOIN products p ON CAST(p.product_id AS VARCHAR) = c.product_id
