-- Top ten categories of the raw log lines with 13 fields, exclusive counting.
WITH counts AS (
    WITH lines AS (
        SELECT string_split(value, '_') AS f FROM action_lines
    ), valid AS (
        SELECT f[7] AS click, f[9] AS orders, f[11] AS pays FROM lines WHERE len(f) = 13
    ), tagged AS (
        SELECT CASE WHEN click <> '-1' THEN 'click' WHEN orders <> 'null' THEN 'order' WHEN pays <> 'null' THEN 'payment' END AS behavior,
            CASE WHEN click <> '-1' THEN click WHEN orders <> 'null' THEN orders WHEN pays <> 'null' THEN pays END AS ids
        FROM valid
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
