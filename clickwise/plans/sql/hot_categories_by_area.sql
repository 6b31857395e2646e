-- Top ten categories within every city area, exclusive counting.
WITH counts AS (
    WITH tagged AS (
        SELECT area,
            CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
                 WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'payment'
            END AS behavior,
            CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN CAST(click_category_id AS VARCHAR)
                 WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN order_category_ids
                 WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN pay_category_ids
            END AS ids
        FROM (SELECT v.* EXCLUDE (date), c.area AS area FROM visit_actions v LEFT JOIN cities c ON v.city_id = c.city_id)
    ), mentions AS (
        SELECT area, behavior, unnest(CASE
            WHEN behavior = 'click' THEN [ids]
            WHEN regexp_replace(ids, ',+$', '') = '' AND ids <> '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(ids, ',+$', ''), ',') END) AS category_id
        FROM tagged WHERE behavior IS NOT NULL
    )
    SELECT area, category_id,
        CAST(count(*) FILTER (WHERE behavior = 'click') AS BIGINT) AS click_count,
        CAST(count(*) FILTER (WHERE behavior = 'order') AS BIGINT) AS order_count,
        CAST(count(*) FILTER (WHERE behavior = 'payment') AS BIGINT) AS pay_count
    FROM mentions
    GROUP BY area, category_id
), ranked AS (
    SELECT area, CAST(row_number() OVER (PARTITION BY area ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS BIGINT) AS rank,
        category_id, click_count, order_count, pay_count
    FROM counts
)
SELECT * FROM ranked
WHERE rank <= 10
