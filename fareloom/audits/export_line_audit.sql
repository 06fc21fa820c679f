SELECT export_date, file_id, verdict, count(*) AS line_count, min(line_id) AS first_line_id
FROM {{classified_lines}} GROUP BY ALL
