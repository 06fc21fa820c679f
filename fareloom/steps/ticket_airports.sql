SELECT visit_id, item_no, route, split_part(route, '-', 1) AS departure, split_part(route, '-', 2) AS arrival
FROM {{ticket_items}}
