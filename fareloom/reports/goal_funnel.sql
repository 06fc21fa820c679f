WITH steps AS (
    SELECT coalesce(traffic_source, '') AS traffic_source, client_id, unnest([1, 2, 3, 4, 5]) AS step_no,
           '<' || coalesce(array_to_string(goals_id, '><'), '') || '>' AS trail
    FROM {{unique_visits}}
),
tested AS (
    SELECT *, trail LIKE left('%<101>%<102>%<103>%<104>%<105>%', 6 * step_no + 1) AS reached,
           trail LIKE left('%<101>%<102>%<103>%<104>%', 6 * step_no - 5) AS reached_previous
    FROM steps
)
SELECT traffic_source, step_no, 100::BIGINT + step_no AS goal_id, count(*) FILTER (reached) AS visit_count,
       count(DISTINCT client_id) FILTER (reached) AS client_count,
       count(*) FILTER (reached) / nullif(count(*) FILTER (reached_previous), 0) AS step_rate
FROM tested GROUP BY ALL
