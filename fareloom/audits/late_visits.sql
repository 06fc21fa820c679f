WITH stored AS (SELECT DISTINCT * FROM {{buying_visits}}),
newest AS (
    SELECT * FROM {{exported_visits}} WHERE visit_date <= (SELECT max(visit_date) FROM stored)
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY export_date DESC, line_id DESC) = 1
)
SELECT visit_id,
       CASE WHEN s.visit_id IS NULL THEN if(len(n.purchase_id) > 0, 'missing', NULL)
            WHEN len(n.purchase_id) = 0 THEN 'withdrawn'
            WHEN n.purchase_id <> s.purchase_id OR n.purchase_revenue <> s.purchase_revenue THEN 'changed'
       END AS status,
       n.visit_date, export_date,
       if(s.visit_id IS NULL, NULL, coalesce(list_sum(s.purchase_revenue), 0)) AS stored_revenue,
       coalesce(list_sum(n.purchase_revenue), 0) AS export_revenue
FROM newest n LEFT JOIN stored s USING (visit_id) WHERE status IS NOT NULL
