WITH slots AS (
    SELECT channel, isodow(started_at)::INT AS start_weekday, hour(started_at)::INT AS start_hour,
           count(DISTINCT nullif(mailing_id, '')) AS mailing_count,
           sum(delivered)::BIGINT AS delivered, sum(opened) AS opened, sum(clicked) AS clicked
    FROM {{report_rows}} ANTI JOIN transactional_mailings USING (mailing_name)
    WHERE started_at IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (opened, clicked),
       if(delivered > 0, opened / delivered, NULL) AS open_rate,
       if(delivered > 0, clicked / delivered, NULL) AS click_rate,
       if(
           sum(delivered) OVER whole > 0 AND sum(opened) OVER whole > 0,
           open_rate / (sum(opened) OVER whole / sum(delivered) OVER whole), NULL
       ) AS open_lift
FROM slots WINDOW whole AS (PARTITION BY channel)
