SELECT depth, if(depth >= 1, strftime(purchaseDate, '%Y-%m'), '(all)') AS purchase_month,
       if(depth >= 2, TrafficSource, '(all)') AS traffic_source,
       if(depth >= 3, UTMSource, '(all)') AS utm_source,
       if(depth >= 4, UTMCampaign, '(all)') AS utm_campaign,
       count(*) AS order_count, count(DISTINCT clientID) AS client_count, sum(ticket)::BIGINT AS tickets,
       sum(o.Revenue) AS revenue, avg(o.Revenue) AS average_order
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM {{usual_orders}}) o
GROUP BY ALL
