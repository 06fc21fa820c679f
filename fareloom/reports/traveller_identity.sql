WITH RECURSIVE tokens AS (
    SELECT client_id, [counter_user_id_hash] AS token FROM visits WHERE counter_user_id_hash NOT IN ('', '0')
    UNION
    SELECT client_id, [pnr, last_name] FROM {{listed_purchases}} WHERE pnr <> '' AND last_name <> ''
),
spokes AS (SELECT client_id, min(client_id) OVER (PARTITION BY token) AS hub FROM tokens),
links (here, there) AS (SELECT client_id, hub FROM spokes UNION SELECT hub, client_id FROM spokes),
members (client_id, traveller_id) USING KEY (client_id) AS (
    SELECT DISTINCT client_id, client_id FROM visits
    UNION ALL
    SELECT there, min(changed.traveller_id)
    FROM members changed JOIN links ON here = changed.client_id JOIN recurring.members known ON known.client_id = there
    WHERE changed.traveller_id < known.traveller_id GROUP BY there
)
SELECT client_id, traveller_id, count(*) OVER traveller AS client_count,
       sum(own_visits) OVER traveller::BIGINT AS visit_count
FROM members JOIN (SELECT client_id, count(DISTINCT visit_id) AS own_visits FROM visits GROUP BY ALL) USING (client_id)
WINDOW traveller AS (PARTITION BY traveller_id)
