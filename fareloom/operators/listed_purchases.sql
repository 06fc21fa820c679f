-- One row per visit and position in its purchase list.
SELECT visit_id, n::INT AS purchase_no, client_id, visit_date, coalesce(traffic_source, '') AS traffic_source,
       id AS purchase_id,
       split_part(id, '&', 1) AS payment_id, split_part(id, '&', 2) AS pnr, split_part(id, '&', 3) AS last_name,
       coalesce(purchase_affiliation[n], '') AS affiliation,
       coalesce(purchase_product_quantity[n], 0) AS quantity,
       coalesce(purchase_revenue[n], 0) AS revenue,
       coalesce(purchase_date_time[n], TIMESTAMP '1970-01-01') AS purchased_at,
       n <= len(purchase_date_time) AS is_timed
FROM (SELECT *, unnest(purchase_id) AS id, generate_subscripts(purchase_id, 1) AS n FROM {{unique_visits}})
