WITH items AS (SELECT *, product_no AS place, false AS any_item_routes FROM {{numbered_items}} WHERE is_first)
SELECT * FROM {{orders_of_items}}
