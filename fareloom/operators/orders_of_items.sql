-- One order per purchase id in `items`. The route is that of the first item which may give it.
WITH details AS (SELECT * FROM {{item_details}} WHERE pnr <> ''),
counts AS (
    PIVOT (SELECT purchase_id, category FROM details)
    ON category IN (
        'ticket', 'seat', 'meal', 'luggage', 'alfaInsurance', 'sealineInsurance', 'alfaHealth', 'sberhealth',
        'aeroexpress', 'pets', 'sportEquipment', 'weapon', 'packing', 'businessLounge', 'autoCheckin',
        'smsNotifications', 'timeToThink', 'unaccompaniedMinor'
    )
    USING count(*) GROUP BY purchase_id
),
buyers (purchase_id, visitID, clientID, PNR, LastName, PaymentID, TrafficSource, UTMSource, UTMCampaign) AS (
    SELECT purchase_id, max(visit_id), max(client_id), max(pnr), max(last_name), max(payment_id),
           max(traffic_source), max(utm_source), max(utm_campaign)
    FROM details GROUP BY ALL
),
trips AS (
    SELECT purchase_id, max(revenue) AS paid, max(fare) AS fare, max(trip) AS trip,
           max(purchased_at::DATE) AS paid_on, max(strftime(purchased_at, '%H:%M:%S')) AS paid_at,
           coalesce(first(route ORDER BY visit_id, place) FILTER (any_item_routes OR category = 'ticket'), '') AS route
    FROM details GROUP BY ALL
)
SELECT buyers.*, counts.* EXCLUDE (purchase_id), paid AS Revenue,
       split_part(route, '-', 1) AS departure, split_part(route, '-', 2) AS arrival,
       fare AS tariff, trip AS type, paid_on AS purchaseDate, paid_at AS purchaseTime
FROM buyers JOIN counts USING (purchase_id) JOIN trips USING (purchase_id)
