WITH sold AS (SELECT * FROM {{usual_orders}} WHERE purchaseDate BETWEEN '2024-01-01' AND '2024-10-04'),
calendar AS (
    SELECT TrafficSource AS traffic_source,
           unnest(generate_series(DATE '2024-01-01', DATE '2024-10-04', INTERVAL 1 DAY))::DATE AS purchase_date
    FROM (SELECT DISTINCT TrafficSource FROM sold)
),
days AS (
    SELECT traffic_source, purchase_date,
           count(*) FILTER (purchaseDate = purchase_date) AS order_count,
           coalesce(sum(sold.Revenue) FILTER (purchaseDate = purchase_date), 0) AS revenue,
           count(clientID) AS orders_7d, coalesce(sum(sold.Revenue), 0) AS revenue_7d,
           count(DISTINCT clientID) AS clients_7d
    FROM calendar
    LEFT JOIN sold ON TrafficSource = traffic_source AND purchaseDate BETWEEN purchase_date - 6 AND purchase_date
    GROUP BY ALL
)
SELECT *, orders_7d / nullif(lag(orders_7d, 7) OVER (PARTITION BY traffic_source ORDER BY purchase_date), 0) - 1
           AS order_growth
FROM days
