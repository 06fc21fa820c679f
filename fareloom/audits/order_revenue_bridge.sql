WITH classed AS (
    SELECT *, CASE WHEN pnr = '' THEN 'no_pnr'
                   WHEN NOT EXISTS (
                       FROM {{listed_products}} t WHERE t.visit_id = p.visit_id AND t.purchase_id = p.purchase_id
                   ) THEN 'no_products' END AS lack
    FROM {{listed_purchases}} p
),
fated AS (
    SELECT *, row_number() OVER (PARTITION BY purchase_id, lack ORDER BY revenue DESC, visit_id DESC) AS n,
           coalesce(lack, if(n = 1, 'order', 'repeated')) AS fate,
           strftime(visit_date, '%Y-%m') AS listed_in,
           max(purchased_at) OVER (PARTITION BY purchase_id, lack) AS last_paid,
           if(fate = 'order', strftime(last_paid, '%Y-%m'), NULL) AS paid_in
    FROM classed
),
placed AS (
    SELECT *, month = listed_in AS listed, coalesce(month = paid_in, false) AS paid
    FROM (SELECT *, unnest(list_distinct([listed_in, paid_in])) AS month FROM fated)
)
SELECT month, count(*) FILTER (listed) AS listed_purchases, sum(if(listed, revenue, 0)) AS listed_revenue,
       sum(if(fate = 'no_pnr', revenue, 0)) AS no_pnr_revenue,
       sum(if(fate = 'no_products', revenue, 0)) AS no_products_revenue,
       sum(if(fate = 'repeated', revenue, 0)) AS repeated_revenue,
       sum(if(fate = 'order' AND NOT paid, revenue, 0)) AS moved_out_revenue,
       sum(if(NOT listed, revenue, 0)) AS moved_in_revenue,
       count(*) FILTER (paid) AS order_count, sum(if(paid, revenue, 0)) AS order_revenue
FROM placed GROUP BY ALL
