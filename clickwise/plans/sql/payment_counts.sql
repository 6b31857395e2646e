-- Payment mentions per category.
WITH p AS (SELECT unnest(CASE WHEN regexp_replace(pay_category_ids, ',+$', '') = '' AND pay_category_ids <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(pay_category_ids, ',+$', ''), ',') END) AS category_id FROM visit_actions
    WHERE pay_category_ids IS NOT NULL AND pay_category_ids <> 'null')
SELECT category_id, CAST(count(*) AS BIGINT) AS pay_count FROM p GROUP BY 1
