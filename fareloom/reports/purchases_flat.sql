SELECT visit_id, purchase_no, client_id, purchase_id, payment_id, pnr, last_name, affiliation, quantity, revenue,
       purchased_at::DATE AS purchase_date, strftime(purchased_at, '%H:%M:%S') AS purchase_time,
       coalesce(products, 0) AS product_count
FROM {{listed_purchases}}
LEFT JOIN (SELECT visit_id, purchase_id, count(*) AS products FROM {{listed_products}} GROUP BY ALL)
USING (visit_id, purchase_id)
