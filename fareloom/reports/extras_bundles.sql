WITH RECURSIVE sold AS (SELECT * FROM {{listed_products}} WHERE purchase_no IS NOT NULL AND purchase_id <> ''),
total AS (SELECT count(DISTINCT purchase_id) FROM sold),
extras AS (
    SELECT *, count(*) OVER (PARTITION BY category) / (FROM total) AS alone
    FROM (SELECT DISTINCT purchase_id, category FROM sold SEMI JOIN product_categories USING (category))
    WHERE category <> 'ticket'
),
subsets AS (
    SELECT purchase_id, [category] AS names, alone AS by_chance FROM extras
    UNION ALL
    SELECT purchase_id, names || [category], by_chance * alone
    FROM subsets JOIN extras USING (purchase_id) WHERE category > names[-1]
)
SELECT array_to_string(names, '+') AS bundle, len(names)::INT AS bundle_size, count(*) AS basket_count,
       count(*) / (FROM total) AS support, count(*) / (FROM total) / min(by_chance) AS lift
FROM subsets WHERE len(names) > 1
GROUP BY names HAVING count(*) * 200 >= (FROM total)
