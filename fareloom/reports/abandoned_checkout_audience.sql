WITH bought AS (SELECT DISTINCT client_id, visit_date FROM {{buying_visits}}),
abandoned AS (
    SELECT * FROM {{unique_visits}} v
    WHERE list_contains(goals_id, 104) AND visit_date + 3 <= (SELECT max(visit_date) FROM visits) AND NOT EXISTS (
        FROM bought b WHERE b.client_id = v.client_id AND b.visit_date BETWEEN v.visit_date AND v.visit_date + 3
    )
)
SELECT client_id, count(*) OVER (PARTITION BY client_id) AS abandoned_visits, visit_id AS last_visit_id,
       visit_date AS last_date, coalesce(traffic_source, '') AS traffic_source,
       EXISTS (FROM bought b WHERE b.client_id = a.client_id AND b.visit_date > a.visit_date) AS bought_later
FROM abandoned a QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY visit_date DESC, visit_id DESC) = 1
