WITH stored AS {{buying_visits}},
days AS (
    SELECT visit_date, count(DISTINCT visit_id) AS visit_count
    FROM (
        SELECT unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY))::DATE AS visit_date FROM stored
    )
    LEFT JOIN stored USING (visit_date) GROUP BY ALL
)
SELECT d.visit_date, d.visit_count, median(e.visit_count) AS usual_count,
       CASE WHEN d.visit_count = 0 THEN 'missing'
            WHEN d.visit_count < usual_count / 2 THEN 'thin' ELSE 'ok' END AS status
FROM days d LEFT JOIN days e ON d.visit_date - e.visit_date IN (7, 14, 21, 28)
GROUP BY d.visit_date, d.visit_count
