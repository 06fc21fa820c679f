WITH labelled AS (SELECT *, if(traffic_source = '', '(none)', traffic_source) AS label FROM {{journey_touches}}),
journeys AS (
    SELECT string_agg(label, ' > ' ORDER BY n) FILTER (label IS DISTINCT FROM previous) AS source_path,
           max(worth) AS worth, count(*) AS visits, max(days_left) AS days_taken
    FROM (SELECT *, lag(label) OVER (PARTITION BY client_id, journey ORDER BY n) AS previous FROM labelled)
    GROUP BY client_id, journey
)
SELECT row_number() OVER (ORDER BY count(*) DESC, source_path)::INT AS path_rank, source_path,
       count(*) AS journey_count, sum(worth) AS revenue, avg(visits) AS mean_visits, avg(days_taken) AS mean_days
FROM journeys GROUP BY source_path QUALIFY path_rank <= 100
