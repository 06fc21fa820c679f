-- One row per visit and product; purchase_no is null if the visit does not list the product's purchase.
SELECT visit_id, visit_date, n::INT AS product_no, list_position(v.purchase_id, id)::INT AS purchase_no,
       id AS purchase_id,
       coalesce(products_brand[n], '') AS brand,
       coalesce(products_category1[n], '') AS category,
       coalesce(products_category2[n], '') AS product_group,
       coalesce(products_id[n], '') AS product_id,
       coalesce(products_name[n], '') AS product_name,
       coalesce(products_price[n], 0) AS price,
       coalesce(products_quantity[n], 0) AS quantity,
       coalesce(products_variant[n], '') AS fare_variant
FROM (
    SELECT *, unnest(products_purchase_id) AS id, generate_subscripts(products_purchase_id, 1) AS n
    FROM {{unique_visits}}
) v
