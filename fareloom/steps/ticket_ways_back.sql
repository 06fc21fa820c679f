SELECT visit_id, item_no, route, arrival || '-' || departure AS way_back FROM {{ticket_airports}}
