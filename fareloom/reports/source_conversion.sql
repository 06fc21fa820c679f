SELECT date_trunc('week', visit_date)::DATE AS week_start, coalesce(traffic_source, '') AS traffic_source,
       coalesce(adv_engine, '') AS adv_engine, coalesce(utm_medium, '') AS utm_medium,
       count(*) AS visit_count, count(DISTINCT client_id) AS client_count, count(*) FILTER (n = 1) AS first_visits,
       count(*) FILTER (len(purchase_id) > 0) AS buying_visits, avg((len(purchase_id) > 0)::INT) AS conversion_rate
FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY visit_date, visit_id) AS n FROM {{unique_visits}})
GROUP BY ALL
