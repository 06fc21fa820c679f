-- The purchases that the luggage model scores, and whether they include luggage.
SELECT purchase_id, bool_or(category = 'luggage') AS has_luggage
FROM {{first_purchases}} p JOIN {{listed_products}} USING (visit_id, purchase_id)
WHERE p.visit_date >= '2024-08-01' GROUP BY purchase_id HAVING bool_or(category = 'ticket')
