WITH items AS (SELECT *, item_no AS place FROM {{numbered_items}})
SELECT purchase_id, count(DISTINCT (visit_id, purchase_no)) AS listing_count,
       count(*) FILTER (category IN (SELECT category FROM product_categories)) AS item_count
FROM {{item_details}} WHERE pnr <> '' GROUP BY ALL
