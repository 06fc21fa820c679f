SELECT visit_id, purchase_no, purchase_id, payment_id, pnr, last_name FROM {{listed_purchases}}
