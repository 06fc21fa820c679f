-- The items that are tickets, with their details.
WITH items AS (SELECT *, item_no AS place FROM {{numbered_items}})
SELECT * FROM {{item_details}} WHERE category = 'ticket'
