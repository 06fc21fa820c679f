SELECT * EXCLUDE (line_id, export_date) FROM {{exported_visits}}
WHERE len(purchase_id) > 0
  AND visit_date BETWEEN (SELECT coalesce(next_start, DATE '2024-01-01') FROM {{load_progress}}) AND '2024-11-15'
