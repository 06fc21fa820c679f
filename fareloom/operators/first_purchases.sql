-- Each non-empty purchase id where it first occurs.
SELECT * FROM {{listed_purchases}} WHERE purchase_id <> ''
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY visit_id, purchase_no) = 1
