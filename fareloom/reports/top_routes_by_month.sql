WITH routes AS (
    SELECT strftime(purchaseDate, '%Y-%m') AS purchase_month, departure, arrival, count(*) AS order_count,
           sum(ticket)::BIGINT AS tickets, sum(Revenue) AS revenue, avg((type = 'RT')::INT) AS round_trip_share
    FROM {{usual_orders}} WHERE departure <> '' AND arrival <> '' GROUP BY ALL
)
SELECT purchase_month,
       row_number() OVER (PARTITION BY purchase_month ORDER BY order_count DESC, departure, arrival)::INT AS route_rank,
       * EXCLUDE (purchase_month), order_count / sum(order_count) OVER (PARTITION BY purchase_month) AS month_share
FROM routes QUALIFY route_rank <= 10
