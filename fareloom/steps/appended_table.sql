SELECT * FROM {{all_buying_visits}}
