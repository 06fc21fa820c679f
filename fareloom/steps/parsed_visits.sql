SELECT * FROM {{exported_visits}}
