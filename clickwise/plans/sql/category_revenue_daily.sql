-- Units and revenue per day and category of the paid products.
WITH paid AS (
    SELECT DISTINCT action_id, substr(action_time, 1, 10) AS day, pay_product_ids FROM visit_actions
    WHERE pay_product_ids <> 'null'
), units AS (
    SELECT day, unnest(string_split(pay_product_ids, ',')) AS piece FROM paid
), priced AS (
    SELECT day, category_id, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS price
    FROM units LEFT JOIN products ON CAST(product_id AS VARCHAR) = piece WHERE piece <> ''
)
SELECT day, category_id, any_value(category_name) AS category_name, count(*) AS units,
    count(*) - count(price) AS unpriced_units, coalesce(sum(price), 0.0) AS revenue
FROM priced LEFT JOIN categories USING (category_id)
GROUP BY day, category_id
