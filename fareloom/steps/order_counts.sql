SELECT * EXCLUDE (
    visitID, clientID, PNR, LastName, PaymentID, TrafficSource, UTMSource, UTMCampaign,
    Revenue, departure, arrival, tariff, type, purchaseDate, purchaseTime
)
FROM {{usual_orders}}
