-- The mailing table for the typed records in `accepted`.
SELECT date, a.mailing_name,
       if(t.mailing_name IS NULL, '', 'email') AS utm_source, if(t.mailing_name IS NULL, '', 'booking') AS utm_medium,
       coalesce(m.utm_campaign, '') AS utm_campaign,
       send, delivered, opened, clicked, unsubscribed, start_date, channel, campaign, category, mailing_id
FROM accepted a
LEFT JOIN campaign_map m ON m.mailing_name = raw_name
LEFT JOIN transactional_mailings t ON t.mailing_name = raw_name
