WITH sends AS (
    SELECT utm_campaign, report_date AS send_date, sum(send)::BIGINT AS letters
    FROM {{report_rows}} WHERE report_date IS NOT NULL GROUP BY ALL HAVING letters > 0
)
SELECT purchase_id, UTMCampaign AS utm_campaign, purchaseDate AS purchase_date, Revenue AS revenue,
       send_date, letters AS send, (purchaseDate - send_date)::INT AS days_since_send
FROM {{usual_orders}} o ASOF LEFT JOIN sends s ON s.utm_campaign = UTMCampaign AND purchaseDate >= send_date
WHERE UTMCampaign IN {{campaign_tags}}
