WITH buyers AS (
    SELECT client_id, (DATE '2024-10-05' - max(visit_date))::INT AS recency_days, count(*) AS frequency,
           sum(revenue::VARCHAR::DECIMAL(30, 2)) AS paid
    FROM {{first_purchases}} GROUP BY ALL
)
SELECT client_id, recency_days, frequency, paid::DOUBLE AS spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY paid) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
