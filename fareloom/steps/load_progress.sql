SELECT max(visit_date) AS last_date, max(visit_date) + 1 AS next_start FROM {{buying_visits}}
