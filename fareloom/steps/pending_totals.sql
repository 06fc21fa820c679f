SELECT visit_date, count(*) AS row_count, count(DISTINCT visit_id) AS visit_count,
       sum(len(purchase_id))::BIGINT AS purchase_count, sum(len(products_purchase_id))::BIGINT AS product_count,
       coalesce(sum(list_sum(purchase_revenue)), 0) AS revenue
FROM {{pending_visits}} GROUP BY ALL
