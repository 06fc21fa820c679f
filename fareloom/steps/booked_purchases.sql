SELECT visit_id, purchase_no, purchase_id, pnr FROM {{listed_purchases}} WHERE pnr <> ''
