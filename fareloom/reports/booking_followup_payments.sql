WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY PNR, LastName ORDER BY purchaseDate, purchaseTime, purchase_id) AS n,
           seat + meal + luggage + alfaInsurance + sealineInsurance + alfaHealth + sberhealth + aeroexpress + pets
           + sportEquipment + weapon + packing + businessLounge + autoCheckin + smsNotifications + timeToThink
           + unaccompaniedMinor AS extras
    FROM {{usual_orders}}
)
SELECT PNR AS pnr, LastName AS last_name, min(purchaseDate) AS first_date,
       sum(Revenue) FILTER (n = 1) AS first_revenue, count(*) - 1 AS followup_count,
       coalesce(sum(Revenue) FILTER (n > 1), 0) AS followup_revenue,
       coalesce(sum(extras) FILTER (n > 1), 0)::BIGINT AS followup_extras,
       count(*) FILTER (n > 1 AND UTMSource = 'email') AS email_followups,
       (min(purchaseDate) FILTER (n = 2) - min(purchaseDate))::INT AS days_to_followup
FROM numbered GROUP BY ALL
