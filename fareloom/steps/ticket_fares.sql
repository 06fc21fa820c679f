SELECT visit_id, item_no, route, fare FROM {{ticket_items}}
