SELECT * REPLACE (
    coalesce(counter_user_id_hash, '') AS counter_user_id_hash, coalesce(traffic_source, '') AS traffic_source,
    coalesce(adv_engine, '') AS adv_engine, coalesce(utm_medium, '') AS utm_medium,
    coalesce(utm_source, '') AS utm_source, coalesce(utm_campaign, '') AS utm_campaign
)
FROM visits
