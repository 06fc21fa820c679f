WITH tags AS {{campaign_tags}},
spellings AS (
    SELECT utm_campaign, count(*) AS visit_count, count(*) FILTER (len(purchase_id) > 0) AS buying_visits
    FROM {{unique_visits}} ANTI JOIN tags USING (utm_campaign) WHERE utm_campaign <> '' GROUP BY ALL
),
-- DuckDB's edit distance counts bytes, so each character is first replaced with one byte: its place in the tag.
measured AS (
    SELECT s.utm_campaign, t.utm_campaign AS nearest_tag, visit_count, buying_visits,
           regexp_extract_all(lower(trim(s.utm_campaign, ' ')), '(?s).') AS written,
           regexp_extract_all(lower(trim(t.utm_campaign, ' ')), '(?s).') AS meant
    FROM spellings s JOIN tags t ON abs(length(trim(s.utm_campaign, ' ')) - length(trim(t.utm_campaign, ' '))) <= 2
)
SELECT utm_campaign, nearest_tag,
       levenshtein(
           coalesce(array_to_string([chr(1 + coalesce(list_position(meant, c), 0)) FOR c IN written], ''), ''),
           coalesce(array_to_string([chr(1 + list_position(meant, c)) FOR c IN meant], ''), '')
       )::INT AS distance,
       visit_count, buying_visits
FROM measured WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY utm_campaign ORDER BY distance, nearest_tag) = 1
