SELECT line_id, export_date, file_id, len(f)::INT AS width FROM {{classified_lines}}
WHERE verdict NOT IN ('blank', 'header')
