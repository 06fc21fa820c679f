WITH mailings AS (
    SELECT mailing_id, channel, min(report_date) AS first_date, max(report_date) AS last_date,
           sum(COLUMNS(['send', 'delivered', 'opened', 'clicked', 'unsubscribed']))::BIGINT
    FROM {{report_rows}} WHERE report_date IS NOT NULL AND mailing_id <> '' GROUP BY ALL
),
rated AS (
    SELECT *, if(send > 0, delivered / send, NULL) AS delivery_rate,
           if(delivered > 0, opened / delivered, NULL) AS open_rate,
           if(delivered > 0, clicked / delivered, NULL) AS click_rate,
           if(delivered > 0, unsubscribed / delivered, NULL) AS unsubscribe_rate,
           if(opened > 0, clicked / opened, NULL) AS click_to_open
    FROM mailings
)
SELECT *, if(click_rate IS NULL, NULL, rank() OVER (PARTITION BY channel ORDER BY click_rate DESC NULLS LAST))
           AS click_rank
FROM rated
