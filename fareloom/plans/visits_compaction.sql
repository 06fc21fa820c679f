SELECT visit_date, count(*) AS rows_before, count(DISTINCT visit_id) AS rows_after,
       min(visit_id) AS min_visit_id, max(visit_id) AS max_visit_id
FROM visits GROUP BY ALL
