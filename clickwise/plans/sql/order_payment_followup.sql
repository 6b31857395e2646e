-- Every ordered product with the first time its user paid for it at or after the order.
WITH actions AS (
    SELECT DISTINCT action_id, user_id, action_time, order_product_ids AS o, pay_product_ids AS p FROM visit_actions
), ordered AS (
    SELECT action_id, user_id, action_time, unnest(string_split(o, ',')) AS product_id FROM actions WHERE o <> 'null'
), orders AS (
    SELECT action_id, product_id, user_id, count(*) AS quantity, action_time AS order_time
    FROM ordered WHERE product_id <> '' GROUP BY ALL
), paid AS (
    SELECT user_id, action_time, unnest(string_split(p, ',')) AS product_id FROM actions WHERE p <> 'null'
)
SELECT o.*, (
    SELECT min(paid.action_time) FROM paid
    WHERE paid.user_id = o.user_id AND paid.product_id = o.product_id AND paid.action_time >= o.order_time
) AS paid_time
FROM orders o
