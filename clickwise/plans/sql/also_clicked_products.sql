-- The ten products most sessions clicked together with each product.
WITH held AS (
    SELECT DISTINCT session_id, click_product_id AS p FROM visit_actions WHERE click_product_id <> -1
), counts AS (
    SELECT a.p AS product_id, b.p AS other_product_id, count(*) AS shared_sessions
    FROM held a JOIN held b ON a.session_id = b.session_id AND a.p <> b.p GROUP BY 1, 2
), ranked AS (
    SELECT product_id,
        row_number() OVER (PARTITION BY product_id ORDER BY shared_sessions DESC, other_product_id) AS rank,
        other_product_id, shared_sessions
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
