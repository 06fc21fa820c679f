SELECT line_id, v[1] AS client_id, v[2] AS counter_user_id_hash, v[3] AS visit_id, v[4] AS visit_date,
       v[5] AS traffic_source, v[6] AS adv_engine, v[7] AS utm_medium, v[8] AS utm_source, v[9] AS utm_campaign,
       v[10] AS goals_id, v[11] AS goals_serial_number, v[12] AS products_brand, v[13] AS products_category1,
       v[14] AS products_category2, v[15] AS products_id, v[16] AS products_name, v[17] AS products_price,
       v[18] AS products_purchase_id, v[19] AS products_quantity, v[20] AS products_variant, v[21] AS purchase_id,
       v[22] AS purchase_affiliation, v[23] AS purchase_product_quantity, v[24] AS purchase_revenue,
       v[25] AS purchase_date_time
FROM (SELECT line_id, string_split(cleaned, chr(9)) AS v FROM {{cleaned_lines}})
WHERE len(v) = 25 AND NOT starts_with(v[1], 'ym:s:clientID')
