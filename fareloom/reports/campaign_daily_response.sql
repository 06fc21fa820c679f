WITH activity (utm_campaign, activity_date, send, clicked, visit_count, buying_visits) AS (
    SELECT utm_campaign, report_date, send, clicked, 0, 0 FROM {{report_rows}} WHERE report_date IS NOT NULL
    UNION ALL
    SELECT utm_campaign, visit_date, 0, 0, 1, (len(purchase_id) > 0)::INT FROM {{unique_visits}}
),
days AS (
    SELECT utm_campaign, activity_date, sum(COLUMNS(* EXCLUDE (utm_campaign, activity_date)))::BIGINT
    FROM activity SEMI JOIN {{campaign_tags}} USING (utm_campaign) GROUP BY ALL
)
SELECT *, sum(clicked) OVER so_far::BIGINT AS clicked_to_date, sum(visit_count) OVER so_far::BIGINT AS visits_to_date
FROM days WINDOW so_far AS (PARTITION BY utm_campaign ORDER BY activity_date)
