SELECT * FROM {{buying_visits}} ORDER BY visit_id
