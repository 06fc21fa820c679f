SELECT date_trunc('week', visit_date + 2)::DATE + 5 AS as_of, as_of - 7 AS first_day, as_of - 1 AS last_day,
       count(*) AS row_count
FROM visits GROUP BY as_of
