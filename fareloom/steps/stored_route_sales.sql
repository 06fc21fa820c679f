SELECT departure, arrival, type AS trip_type, count(*) AS order_count, sum(Revenue) AS revenue
FROM {{usual_orders}} GROUP BY ALL
