SELECT purchase_id, count(*) AS occurrences, count(DISTINCT visit_id) AS visit_count,
       count(DISTINCT client_id) AS client_count, min(visit_id) AS first_visit_id,
       min(visit_date) AS first_date, max(visit_date) AS last_date, sum(revenue) FILTER (n > 1) AS surplus_revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY visit_id, purchase_no) AS n
    FROM {{listed_purchases}} WHERE purchase_id <> ''
)
GROUP BY ALL HAVING count(*) > 1
