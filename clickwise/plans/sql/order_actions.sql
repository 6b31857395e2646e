-- Action rows that hold an order.
SELECT * FROM visit_actions WHERE order_category_ids IS NOT NULL AND order_category_ids <> 'null'
