SELECT traffic_source, count(*) AS touch_count,
       sum(if(n = 1, worth, 0)) AS first_touch, sum(if(bought, worth, 0)) AS last_touch,
       sum(worth / visits) AS linear, sum(worth * pow(0.5, days_left / 7) / weights) AS time_decay
FROM (SELECT *, sum(pow(0.5, days_left / 7)) OVER (PARTITION BY client_id, journey) AS weights FROM {{journey_touches}})
GROUP BY ALL
