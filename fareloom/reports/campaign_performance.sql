WITH mailed AS (
    SELECT utm_campaign, bool_or(utm_medium = 'booking') AS is_service,
           sum(COLUMNS(['send', 'delivered', 'opened', 'clicked', 'unsubscribed']))::BIGINT
    FROM {{newest_mailings}} WHERE date BETWEEN '2024-01-01' AND '2024-10-04' GROUP BY ALL
),
sold AS (
    SELECT UTMCampaign AS utm_campaign, count(*) AS order_count, sum(ticket)::BIGINT AS tickets, sum(Revenue) AS revenue
    FROM {{usual_orders}} WHERE purchaseDate BETWEEN '2024-01-01' AND '2024-10-04' GROUP BY ALL
),
joined AS (
    SELECT utm_campaign, coalesce(is_service, false) AS transactional,
           coalesce(COLUMNS(* EXCLUDE (utm_campaign, is_service)), 0)
    FROM {{campaign_tags}} LEFT JOIN mailed USING (utm_campaign) LEFT JOIN sold USING (utm_campaign)
)
SELECT *, if(clicked > 0, order_count / clicked, NULL) AS orders_per_click,
       if(delivered > 0, revenue / delivered, NULL) AS revenue_per_delivered
FROM joined
