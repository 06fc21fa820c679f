SELECT client_id, count(*) AS row_estimate, (SELECT count(*) FROM visits) AS total_rows
FROM visits GROUP BY client_id HAVING count(*) * 200 >= (SELECT count(*) FROM visits)
