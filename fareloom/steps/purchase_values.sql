SELECT visit_id, purchase_no, purchase_id, affiliation, quantity, revenue, purchased_at FROM {{listed_purchases}}
