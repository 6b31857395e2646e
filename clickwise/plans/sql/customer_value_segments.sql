-- Every paying user scored by last payment, number of payments and revenue.
WITH paid AS (
    SELECT DISTINCT action_id, user_id, action_time, pay_product_ids FROM visit_actions
    WHERE pay_product_ids <> 'null' AND user_id IS NOT NULL
), units AS (
    SELECT user_id, unnest(string_split(pay_product_ids, ',')) AS piece FROM paid
), revenue AS (
    SELECT user_id, sum(unit_price) AS revenue FROM units JOIN products ON CAST(product_id AS VARCHAR) = piece
    WHERE NOT isnan(unit_price) GROUP BY user_id
), users AS (
    SELECT user_id, max(action_time) AS last_paid, count(*) AS payments, round(coalesce(any_value(revenue), 0.0), 2) AS revenue
    FROM paid LEFT JOIN revenue USING (user_id) GROUP BY user_id
)
SELECT *,
    1 + 5 * (rank() OVER (ORDER BY last_paid) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS value_score
FROM users
