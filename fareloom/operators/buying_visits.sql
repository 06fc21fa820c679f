-- The visits that list a purchase, copies included.
SELECT * FROM visits WHERE len(purchase_id) > 0
