-- The three most clicked products of each top-ten category.
WITH top AS (
    WITH counts AS (
        WITH tagged AS (
            SELECT
                CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                     WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
                     WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'payment'
                END AS behavior,
                CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN CAST(click_category_id AS VARCHAR)
                     WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN order_category_ids
                     WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN pay_category_ids
                END AS ids
            FROM visit_actions
        ), mentions AS (
            SELECT behavior, unnest(CASE
                WHEN behavior = 'click' THEN [ids]
                WHEN regexp_replace(ids, ',+$', '') = '' AND ids <> '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(ids, ',+$', ''), ',') END) AS category_id
            FROM tagged WHERE behavior IS NOT NULL
        )
        SELECT category_id,
            CAST(count(*) FILTER (WHERE behavior = 'click') AS BIGINT) AS click_count,
            CAST(count(*) FILTER (WHERE behavior = 'order') AS BIGINT) AS order_count,
            CAST(count(*) FILTER (WHERE behavior = 'payment') AS BIGINT) AS pay_count
        FROM mentions
        GROUP BY category_id
    ), ranked AS (
        SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS BIGINT) AS rank,
            category_id, click_count, order_count, pay_count
        FROM counts
    )
    SELECT * FROM ranked
    WHERE rank <= 10
), clicks AS (
    SELECT CAST(click_category_id AS VARCHAR) AS category_id, CAST(click_product_id AS VARCHAR) AS product_id
    FROM visit_actions WHERE click_category_id IS NOT NULL AND click_category_id <> -1
), counts AS (
    SELECT category_id, product_id, CAST(count(*) AS BIGINT) AS click_count
    FROM clicks WHERE category_id IN (SELECT category_id FROM top) GROUP BY 1, 2
), ranked AS (
    SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, product_id) AS BIGINT) AS rank,
        product_id, click_count FROM counts
)
SELECT * FROM ranked WHERE rank <= 3
