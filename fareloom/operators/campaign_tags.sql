SELECT DISTINCT utm_campaign FROM campaign_map WHERE utm_campaign <> ''
