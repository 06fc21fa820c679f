-- Each cleaned line with its verdict. `bare` holds each field's elements, if these have no commas.
WITH split AS (
    SELECT *, [regexp_extract_all(e, $$[^\[\],']+$$) FOR e IN f] AS bare FROM {{cleaned_lines}}
),
checked AS (
    SELECT *,
           list_bool_and([regexp_full_match(e, '\d+') AND try_cast(e AS BIGINT) IS NOT NULL FOR e IN [f[1], f[3]]])
               AS ids,
           regexp_full_match(f[4], '\d{4}-\d\d-\d\d') AND try_cast(f[4] AS DATE) >= DATE '0001-01-01' AS dated,
           list_bool_and([
               regexp_full_match(e, $$(?s)\[('([^'\\]|\\.)*'(,'([^'\\]|\\.)*')*)?\]$$)
               FOR e IN list_select(f, [12, 13, 14, 15, 16, 18, 20, 21, 22])
           ]) AS texts,
           list_bool_and([regexp_full_match(e, '\[(-?\d+(,-?\d+)*)?\]') FOR e IN list_select(f, [10, 11, 19, 23])])
           AND [e FOR e IN flatten(list_select(bare, [10, 11, 19, 23])) IF try_cast(e AS BIGINT) IS NULL] = []
               AS counts,
           list_bool_and([regexp_full_match(e, '\[(-?\d+(\.\d+)?(,-?\d+(\.\d+)?)*)?\]') FOR e IN [f[17], f[24]]])
           AND [e FOR e IN bare[17] || bare[24] IF isfinite(try_cast(e AS DOUBLE)) IS NOT TRUE] = [] AS amounts,
           regexp_full_match(
               regexp_replace(
                   replace(f[25], 'T', '?'), $$'\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'$$, 'T', 'g'
               ),
               '\[(T(,T)*)?\]'
           )
           AND [e FOR e IN bare[25] IF (try_cast(e AS TIMESTAMP) >= TIMESTAMP '0001-01-01') IS NOT TRUE] = [] AS times
    FROM split
)
SELECT line_id, export_date, file_id, line_text, f, bare,
       CASE WHEN cleaned = '' THEN 'blank'
            WHEN starts_with(cleaned, 'ym:s:clientID') THEN 'header'
            WHEN len(f) <> 25 THEN 'wrong_width'
            WHEN NOT ids THEN 'bad_id'
            WHEN dated IS NOT TRUE THEN 'bad_date'
            WHEN NOT (texts AND counts AND amounts AND times) THEN 'bad_array'
            WHEN f[21] = '[]' THEN 'no_purchase'
            ELSE 'purchase' END AS verdict
FROM checked
