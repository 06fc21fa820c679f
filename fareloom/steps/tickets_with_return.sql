SELECT visit_id, item_no, route FROM {{ticket_items}} WHERE has_way_back
