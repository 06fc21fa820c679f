WITH sales AS (
    SELECT strftime(visit_date, '%Y-%m') AS visit_month, category,
           category IN (SELECT category FROM product_categories) AS known,
           count(*) AS product_count, sum(quantity)::BIGINT AS units, sum(price * quantity) AS amount
    FROM {{listed_products}} WHERE purchase_no IS NOT NULL GROUP BY 1, 2
)
SELECT *, amount / nullif(greatest(sum(amount) OVER (PARTITION BY visit_month), 0), 0) AS amount_share FROM sales
