SELECT route, coalesce(fare, '') AS tariff, count(*) AS ticket_count,
       min(price) AS min_price, median(price) AS median_price, max(price) AS max_price, avg(price) AS mean_price
FROM (
    SELECT unnest(products_category1) AS category, unnest(products_id) AS route,
           unnest(products_variant) AS fare, unnest(products_price) AS price
    FROM {{unique_visits}}
)
WHERE category = 'ticket' AND price > 0 AND route <> ''
GROUP BY ALL
