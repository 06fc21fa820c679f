WITH names AS (
    SELECT coalesce(mailing_name, '') AS name, count(*) AS row_count, sum(send)::BIGINT AS send
    FROM {{report_rows}} GROUP BY ALL
)
SELECT name AS mailing_name, row_count, send, m.mailing_name AS suggested_name, m.utm_campaign AS suggested_tag
FROM names LEFT JOIN campaign_map m
  ON trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n]+', ' ', 'g'), ' ')
   = trim(regexp_replace(lower(nfc_normalize(m.mailing_name)), '[ \t\r\n]+', ' ', 'g'), ' ')
WHERE name NOT IN (SELECT mailing_name FROM campaign_map)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY m.mailing_name) = 1
