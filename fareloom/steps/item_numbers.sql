SELECT visit_id, purchase_no, purchase_id, item_no FROM {{numbered_items}}
