SELECT t.* EXCLUDE (visit_date), purchased_at
FROM {{listed_products}} t JOIN {{listed_purchases}} p USING (visit_id, purchase_no)
