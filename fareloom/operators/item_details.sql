-- The fields of the rows of `items`, read from the product arrays at their `place`.
SELECT i.*, coalesce(v.utm_source, '') AS utm_source, coalesce(v.utm_campaign, '') AS utm_campaign,
       coalesce(products_category1[place], '') AS category,
       if(category = 'ticket', coalesce(products_id[place], ''), '') AS route,
       if(category = 'ticket', coalesce(products_variant[place], ''), '') AS fare,
       list_contains(products_id, split_part(route, '-', 2) || '-' || split_part(route, '-', 1)) AS has_way_back,
       if(route = '', '', if(has_way_back, 'RT', 'OW')) AS trip
FROM items i JOIN {{unique_visits}} v USING (visit_id)
