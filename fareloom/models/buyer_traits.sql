-- The columns of the buyer segments that are not learned.
WITH sizes AS (
    SELECT client_id, purchase_id, greatest(revenue, 0) AS paid,
           count(*) FILTER (category = 'ticket') AS tickets, count(*) FILTER (category <> 'ticket') AS extras
    FROM {{first_purchases}} LEFT JOIN {{listed_products}} USING (visit_id, purchase_id) GROUP BY ALL
)
SELECT client_id, count(*) AS purchase_count, avg(paid) AS mean_revenue,
       avg(tickets) AS mean_tickets, avg(extras) AS mean_extras
FROM sizes GROUP BY ALL
