WITH ticketed AS (
    SELECT tariff, type AS trip_type, ticket, COLUMNS(lambda name: name NOT SIMILAR TO
           '[A-Z].*|.*ID|purchase.*|ticket|departure|arrival|tariff|type')
    FROM {{usual_orders}} WHERE ticket > 0
)
SELECT tariff, trip_type, extra, count(*) AS order_count, count(*) FILTER (items > 0) AS orders_with_extra,
       sum(items)::BIGINT AS item_count, avg((items > 0)::INT) AS attach_rate,
       sum(items) / sum(ticket) AS items_per_ticket
FROM (UNPIVOT ticketed ON COLUMNS(* EXCLUDE (tariff, trip_type, ticket)) INTO NAME extra VALUE items)
GROUP BY ALL
