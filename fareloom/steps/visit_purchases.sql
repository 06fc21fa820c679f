SELECT visit_id, client_id, visit_date, unnest(purchase_id) AS purchase_id FROM {{unique_visits}}
