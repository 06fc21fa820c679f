WITH measured AS (
    SELECT visit_id, purchase_id, products_purchase_id, products_category1,
           [len(goals_id), len(goals_serial_number)] AS goals,
           [len(products_brand), len(products_category1), len(products_category2), len(products_id),
            len(products_name), len(products_price), len(products_purchase_id), len(products_quantity),
            len(products_variant)] AS products,
           [len(purchase_id), len(purchase_affiliation), len(purchase_product_quantity), len(purchase_revenue),
            len(purchase_date_time)] AS purchases
    FROM {{unique_visits}}
),
bought AS {{listed_purchases}},
sold AS {{listed_products}},
findings (visit_id, issue, amount) AS (
    SELECT visit_id, 'goal_lengths', list_max(goals) - list_min(goals) FROM measured
    UNION ALL SELECT visit_id, 'product_lengths', list_max(products) - list_min(products) FROM measured
    UNION ALL SELECT visit_id, 'purchase_lengths', list_max(purchases) - list_min(purchases) FROM measured
    UNION ALL SELECT visit_id, 'orphan_products', 1 FROM sold WHERE purchase_no IS NULL
    UNION ALL SELECT visit_id, 'no_products', 1 FROM bought ANTI JOIN sold USING (visit_id, purchase_id)
    UNION ALL SELECT visit_id, 'repeated_id', count(*) - count(DISTINCT purchase_id) FROM bought GROUP BY visit_id
    UNION ALL SELECT visit_id, 'no_pnr', 1 FROM bought WHERE pnr = ''
    UNION ALL
    SELECT visit_id, 'unknown_category', 1
    FROM (SELECT visit_id, unnest(products_category1) AS category FROM measured)
    ANTI JOIN product_categories USING (category)
    UNION ALL
    SELECT visit_id, 'out_of_order', 1 FROM sold WHERE purchase_no IS NOT NULL
    QUALIFY purchase_no < lag(purchase_no) OVER (PARTITION BY visit_id ORDER BY product_no)
)
SELECT visit_id, issue, sum(amount)::BIGINT AS amount FROM findings WHERE amount > 0 GROUP BY ALL
