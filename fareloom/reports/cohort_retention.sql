WITH bought AS (
    SELECT *, date_trunc('month', min(visit_date) OVER (PARTITION BY client_id)) AS cohort FROM {{first_purchases}}
),
calendar AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort, (SELECT max(visit_date) FROM visits)))) AS n
    FROM (SELECT cohort, count(DISTINCT client_id) AS cohort_size FROM bought GROUP BY ALL)
),
cells AS (
    SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, n::INT AS month_offset, cohort_size,
           count(DISTINCT client_id) AS active_clients, coalesce(sum(b.revenue), 0) AS revenue
    FROM calendar c LEFT JOIN bought b ON b.cohort = c.cohort AND date_diff('month', b.cohort, visit_date) = n
    GROUP BY ALL
)
SELECT *, active_clients / cohort_size AS retention,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size AS value_per_client
FROM cells
