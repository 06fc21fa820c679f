-- The routes and weeks that are forecast, and the bookings that they got.
WITH booked AS (
    SELECT DISTINCT visit_id, visit_date, route
    FROM (SELECT *, unnest(products_id) AS route, unnest(products_category1) AS category FROM visits)
    WHERE category = 'ticket' AND route <> ''
)
SELECT route, week_start, count(*) FILTER (visit_date BETWEEN week_start AND week_start + 6) AS actual
FROM (SELECT *, DATE '2024-09-07' + unnest([0, 7, 14, 21]) AS week_start FROM booked)
GROUP BY route, week_start HAVING min(visit_date) <= '2024-09-06'
