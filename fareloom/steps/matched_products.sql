SELECT * FROM {{visit_products}} SEMI JOIN {{listed_purchases}} USING (visit_id, purchase_id)
