-- Each visit once.
SELECT DISTINCT * FROM visits
