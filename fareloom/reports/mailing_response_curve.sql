WITH ages AS (
    SELECT category, (report_date - started_at::DATE)::INT AS age_days,
           count(DISTINCT nullif(mailing_id, '')) AS mailing_count,
           sum(opened)::BIGINT AS opened, sum(clicked)::BIGINT AS clicked
    FROM {{report_rows}} WHERE report_date >= started_at::DATE GROUP BY ALL
)
SELECT *, sum(opened) OVER so_far / nullif(greatest(sum(opened) OVER whole, 0), 0) AS opened_share,
       sum(clicked) OVER so_far / nullif(greatest(sum(clicked) OVER whole, 0), 0) AS clicked_share
FROM ages WINDOW whole AS (PARTITION BY category), so_far AS (PARTITION BY category ORDER BY age_days)
