WITH shown AS (
    SELECT visit_id, visit_date, export_date,
           if(len(purchase_id) > 0, (visit_date, purchase_id, purchase_revenue), NULL) AS purchases
    FROM (SELECT * FROM visits UNION ALL BY NAME SELECT * FROM {{exported_visits}})
    QUALIFY row_number() OVER (PARTITION BY visit_id, export_date ORDER BY line_id DESC) = 1
),
changes AS (
    SELECT *, row_number() OVER in_time > 1 AS restated FROM shown
    WINDOW in_time AS (PARTITION BY visit_id ORDER BY export_date NULLS FIRST)
    QUALIFY export_date IS NOT NULL AND purchases IS DISTINCT FROM lag(purchases) OVER in_time
),
settled AS (
    SELECT arg_max(export_date - visit_date, export_date)::INT AS days_to_settle, bool_or(restated) AS restated
    FROM changes GROUP BY visit_id
)
SELECT days_to_settle, count(*) AS visit_count, count(*) FILTER (restated) AS restated_visits,
       sum(count(*)) OVER (ORDER BY days_to_settle) / sum(count(*)) OVER () AS settled_share
FROM settled GROUP BY days_to_settle
