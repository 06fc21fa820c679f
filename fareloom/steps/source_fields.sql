SELECT visit_id, visit_date, traffic_source, adv_engine, utm_medium, utm_source, utm_campaign FROM {{named_fields}}
