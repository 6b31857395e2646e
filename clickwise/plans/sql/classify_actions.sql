-- Every action row with its single behaviour.
SELECT action_id, session_id,
    CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
         WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'payment'
         WHEN search_keyword IS NOT NULL AND search_keyword <> 'null' THEN 'search'
    END AS behavior
FROM visit_actions
