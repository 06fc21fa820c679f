-- The typed visit in each good export line.
WITH good AS (
    SELECT *, [
        [regexp_replace(e, '(?s)\\(.)', '\1', 'g') FOR e IN regexp_extract_all(field, $$(?s)'((?:[^'\\]|\\.)*)'$$, 1)]
        FOR field IN f
    ] AS texts
    FROM {{classified_lines}} WHERE verdict IN ('purchase', 'no_purchase')
)
SELECT line_id, export_date,
       try_cast(f[1] AS BIGINT) AS client_id, f[2] AS counter_user_id_hash,
       try_cast(f[3] AS BIGINT) AS visit_id, try_cast(f[4] AS DATE) AS visit_date,
       f[5] AS traffic_source, f[6] AS adv_engine, f[7] AS utm_medium, f[8] AS utm_source, f[9] AS utm_campaign,
       try_cast(bare[10] AS BIGINT[]) AS goals_id, try_cast(bare[11] AS BIGINT[]) AS goals_serial_number,
       texts[12] AS products_brand, texts[13] AS products_category1, texts[14] AS products_category2,
       texts[15] AS products_id, texts[16] AS products_name, try_cast(bare[17] AS DOUBLE[]) AS products_price,
       texts[18] AS products_purchase_id, try_cast(bare[19] AS BIGINT[]) AS products_quantity,
       texts[20] AS products_variant, texts[21] AS purchase_id, texts[22] AS purchase_affiliation,
       try_cast(bare[23] AS BIGINT[]) AS purchase_product_quantity,
       try_cast(bare[24] AS DOUBLE[]) AS purchase_revenue, try_cast(bare[25] AS TIMESTAMP[]) AS purchase_date_time
FROM good
