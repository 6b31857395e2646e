-- Category texts that are not plain decimal integers, with the id they read as.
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
SELECT category_id AS category_text, CAST(count(*) AS BIGINT) AS mentions,
    CASE WHEN regexp_full_match(trim(category_id, ' 	
' || chr(11) || chr(12)), '[0-9]+')
         THEN TRY_CAST(trim(category_id, ' 	
' || chr(11) || chr(12)) AS BIGINT) END AS canonical_id
FROM mentions
WHERE NOT regexp_full_match(category_id, '0|[1-9][0-9]*')
GROUP BY category_id
