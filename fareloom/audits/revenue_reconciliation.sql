WITH stated AS (
    SELECT visit_id, purchase_id, arg_min(revenue, purchase_no) AS stated_revenue,
           arg_min(quantity, purchase_no) AS stated_quantity
    FROM {{listed_purchases}} GROUP BY ALL
),
compared AS (
    SELECT visit_id, purchase_id, stated_revenue,
           coalesce(sum(price * quantity ORDER BY product_no), 0) AS product_revenue,
           stated_quantity, coalesce(sum(quantity), 0)::BIGINT AS product_quantity
    FROM stated LEFT JOIN {{listed_products}} USING (visit_id, purchase_id) GROUP BY ALL
)
SELECT *, ['revenue', 'quantity', 'both'][
    (abs(stated_revenue - product_revenue) > 0.005)::INT + 2 * (stated_quantity <> product_quantity)::INT
] AS mismatch
FROM compared WHERE mismatch IS NOT NULL
