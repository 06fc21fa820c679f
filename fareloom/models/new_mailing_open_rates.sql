-- The mailings whose open rate is predicted, and the rate that they got.
SELECT mailing_id, sum(opened) / sum(delivered) AS open_rate
FROM {{report_rows}} WHERE report_date IS NOT NULL AND mailing_id <> ''
GROUP BY mailing_id HAVING sum(delivered) > 0 AND min(report_date) >= '2024-07-01'
