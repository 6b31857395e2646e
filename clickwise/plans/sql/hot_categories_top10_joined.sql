-- Top ten categories of the raw log lines with 13 fields, independent counting.
WITH counts AS (
    WITH lines AS (
        SELECT string_split(value, '_') AS f FROM action_lines
    ), valid AS (
        SELECT f[7] AS click, f[9] AS orders, f[11] AS pays FROM lines WHERE len(f) = 13
    ), pieces AS (
        SELECT 'click' AS behavior, [click] AS ids FROM valid WHERE click <> '-1'
        UNION ALL
        SELECT 'order', CASE WHEN regexp_replace(orders, ',+$', '') = '' AND orders <> '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(orders, ',+$', ''), ',') END FROM valid WHERE orders <> 'null'
        UNION ALL
        SELECT 'payment', CASE WHEN regexp_replace(pays, ',+$', '') = '' AND pays <> '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(pays, ',+$', ''), ',') END FROM valid WHERE pays <> 'null'
    ), mentions AS (
        SELECT behavior, unnest(ids) AS category_id FROM pieces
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
