SELECT visit_id, purchase_no, purchase_id, visit_date, purchased_at::DATE AS purchase_date FROM {{listed_purchases}}
