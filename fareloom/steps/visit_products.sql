SELECT visit_id, product_no, purchase_no, purchase_id, category, product_id FROM {{listed_products}}
