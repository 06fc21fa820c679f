SELECT visit_id, item_no, route, trip AS trip_type FROM {{ticket_items}}
