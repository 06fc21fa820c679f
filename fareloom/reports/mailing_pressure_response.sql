WITH letters AS (
    SELECT DISTINCT client_id, mailing_id, send_date FROM mailing_recipients
    WHERE NOT held_out AND client_id IS NOT NULL AND mailing_id IS NOT NULL AND send_date IS NOT NULL
),
answered AS (
    SELECT client_id,
           (SELECT count(*) FROM letters e
            WHERE e.client_id = l.client_id AND l.send_date - e.send_date BETWEEN 1 AND 28) AS prior_letters,
           (SELECT max(len(purchase_id)) FROM visits v
            WHERE v.client_id = l.client_id AND utm_source = 'email'
              AND visit_date - l.send_date BETWEEN 0 AND 6) AS most
    FROM letters l
)
SELECT prior_letters, count(*) AS letter_count, count(DISTINCT client_id) AS client_count,
       count(most) AS visited_letters, count(*) FILTER (most > 0) AS bought_letters,
       visited_letters / letter_count AS visit_rate, bought_letters / letter_count AS buy_rate
FROM answered GROUP BY prior_letters
