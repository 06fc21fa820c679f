WITH one_way AS (
    SELECT *, purchaseDate + purchaseTime::TIME AS paid_at
    FROM {{usual_orders}} WHERE type = 'OW' AND departure <> '' AND arrival <> ''
)
SELECT a.purchase_id, b.purchase_id AS return_purchase_id, a.clientID AS client_id, a.departure, a.arrival,
       (b.purchaseDate - a.purchaseDate)::INT AS days_between, a.Revenue + b.Revenue AS revenue
FROM one_way a JOIN one_way b
  ON a.clientID = b.clientID AND a.LastName = b.LastName AND a.departure = b.arrival AND a.arrival = b.departure
 AND b.paid_at > a.paid_at AND b.purchaseDate <= a.purchaseDate + 30
QUALIFY row_number() OVER (PARTITION BY a.purchase_id ORDER BY b.paid_at, b.purchase_id) = 1
