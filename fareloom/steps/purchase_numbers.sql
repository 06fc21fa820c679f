SELECT visit_id, purchase_no, purchase_id,
       row_number() OVER (PARTITION BY visit_id, purchase_id ORDER BY purchase_no) > 1 AS is_repeat
FROM {{listed_purchases}}
