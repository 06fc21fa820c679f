SELECT * FROM {{rows_by_date}} WHERE report_date BETWEEN '2023-06-01' AND '2024-10-04'
