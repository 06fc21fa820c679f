-- Each purchase of a visit paired with the products that name it, numbered through the visit.
SELECT p.*, product_no, p.purchase_no = t.purchase_no AS is_first,
       row_number() OVER (PARTITION BY visit_id ORDER BY p.purchase_no, product_no)::INT AS item_no
FROM {{listed_purchases}} p JOIN {{listed_products}} t USING (visit_id, purchase_id)
