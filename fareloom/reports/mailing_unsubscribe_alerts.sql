WITH days AS (
    SELECT mailing_id, report_date, sum(delivered) AS n, sum(unsubscribed) AS lost
    FROM {{report_rows}} WHERE report_date IS NOT NULL AND mailing_id <> '' GROUP BY ALL
)
SELECT d.mailing_id, d.report_date, d.n::BIGINT AS delivered, d.lost::BIGINT AS unsubscribed,
       count(*) AS baseline_days, d.lost / d.n AS unsubscribe_rate, sum(b.lost) / sum(b.n) AS baseline_rate
FROM days d JOIN days b ON b.mailing_id = d.mailing_id AND d.report_date - b.report_date BETWEEN 1 AND 28
WHERE d.n > 0 AND d.lost >= 5
GROUP BY d.mailing_id, d.report_date, d.n, d.lost
HAVING sum(b.n) > 0 AND count(*) >= 7 AND d.lost * sum(b.n) > 3 * sum(b.lost) * d.n
