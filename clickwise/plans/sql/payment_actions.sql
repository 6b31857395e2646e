-- Action rows that hold a payment.
SELECT * FROM visit_actions WHERE pay_category_ids IS NOT NULL AND pay_category_ids <> 'null'
