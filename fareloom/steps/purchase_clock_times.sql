SELECT visit_id, purchase_no, purchase_id, strftime(purchased_at, '%H:%M:%S') AS purchase_time FROM {{listed_purchases}}
