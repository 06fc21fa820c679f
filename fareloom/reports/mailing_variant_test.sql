WITH variants AS (
    SELECT mailing_id, variant_num, sum(delivered)::BIGINT AS n, sum(clicked)::BIGINT AS clicks
    FROM {{report_rows}} WHERE mailing_id <> '' AND variant_num <> ''
    GROUP BY ALL HAVING n > 0 AND clicks BETWEEN 0 AND n
),
tested AS (
    SELECT mailing_id, v.variant_num, v.n AS delivered, c.n AS control_delivered,
           v.clicks / v.n AS click_rate, c.clicks / c.n AS control_rate, (v.clicks + c.clicks) / (v.n + c.n) AS p,
           (click_rate - control_rate) / nullif(sqrt(p * (1 - p) * (1 / v.n + 1 / c.n)), 0) AS z_score
    FROM variants v JOIN variants c USING (mailing_id) WHERE c.variant_num = '1' AND v.variant_num <> '1'
)
SELECT * EXCLUDE (p), coalesce(abs(z_score) > 1.96, false) AS significant FROM tested
