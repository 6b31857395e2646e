-- One row per piece of every order's category list.
SELECT action_id, unnest(CASE WHEN regexp_replace(order_category_ids, ',+$', '') = '' AND order_category_ids <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(order_category_ids, ',+$', ''), ',') END) AS category_id
FROM visit_actions WHERE order_category_ids IS NOT NULL AND order_category_ids <> 'null'
