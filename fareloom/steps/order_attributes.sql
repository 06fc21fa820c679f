SELECT purchase_id, PaymentID, PNR, LastName, visitID, clientID, TrafficSource, UTMSource, UTMCampaign,
       Revenue, tariff, type, purchaseDate, purchaseTime
FROM {{usual_orders}}
