WITH accepted AS (SELECT * FROM {{typed_file_records}} WHERE is_sound AND date BETWEEN '2023-06-01' AND '2024-11-15')
SELECT * FROM {{tagged_mailings}}
