SELECT line_id, replace(products_name, '"', '') AS products_name,
       replace(purchase_date_time, '\', '') AS purchase_date_time
FROM {{named_fields}}
