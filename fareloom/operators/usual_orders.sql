-- The order table with its purchase ids: item n is read from position n.
WITH items AS (SELECT *, item_no AS place, true AS any_item_routes FROM {{numbered_items}})
SELECT * FROM {{orders_of_items}}
