SELECT purchase_id, departure, arrival FROM {{usual_orders}}
