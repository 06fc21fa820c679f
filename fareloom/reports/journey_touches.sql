-- The visits that lead up to a purchase, with their place `n` in the journey and that journey's figures.
WITH cut AS (
    SELECT *, len(purchase_id) > 0 AS bought,
           count(*) FILTER (len(purchase_id) > 0)
               OVER (PARTITION BY client_id ORDER BY visit_date DESC, visit_id DESC) AS journey
    FROM {{unique_visits}}
)
SELECT client_id, journey, coalesce(traffic_source, '') AS traffic_source, bought,
       row_number() OVER (PARTITION BY client_id, journey ORDER BY visit_date, visit_id) AS n,
       count(*) OVER whole AS visits, max(visit_date) OVER whole - visit_date AS days_left,
       coalesce(sum(list_sum(purchase_revenue)) FILTER (bought) OVER whole, 0) AS worth
FROM cut WHERE journey > 0
WINDOW whole AS (PARTITION BY client_id, journey)
