SELECT * FROM {{buying_visits}}
UNION ALL
SELECT * EXCLUDE (line_id, export_date) FROM {{exported_visits}} WHERE len(purchase_id) > 0
