SELECT client_id, replace(coalesce(counter_user_id_hash, ''), chr(13), '') AS counter_user_id_hash,
       visit_id, visit_date,
       replace(coalesce(COLUMNS('^(traffic_source|adv_engine|utm_.*)$'), ''), chr(13), '') AS '\1',
       goals_id, goals_serial_number,
       list_transform(COLUMNS('^(products_(brand|category.|id|name))$'), lambda e: replace(e, chr(13), '')) AS '\1',
       products_price,
       [replace(e, chr(13), '') FOR e IN products_purchase_id] AS products_purchase_id,
       products_quantity,
       list_transform(COLUMNS('^(.*_variant|purchase_(id|affiliation))$'), lambda e: replace(e, chr(13), '')) AS '\1',
       purchase_product_quantity, purchase_revenue,
       [date_trunc('second', e) FOR e IN purchase_date_time] AS purchase_date_time
FROM {{buying_visits}}
