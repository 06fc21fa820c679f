SELECT * EXCLUDE (purchase_id) FROM {{usual_orders}}
