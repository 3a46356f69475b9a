-- uses: fetch_specs_by_key, fetch_specs_by_name, fetch_specs_search_envelope, fetch_specs_search_list
WITH offers AS (
    SELECT product_id, 1 AS rank, 'by_key' AS provider, model FROM fetch_specs_by_key
    UNION ALL
    SELECT product_id, 2, 'catalogue', model
    FROM feed_products JOIN fetch_specs_by_name USING (product_name)
    UNION ALL
    SELECT product_id, 3, 'envelope_search', model
    FROM feed_products JOIN fetch_specs_search_envelope USING (product_name) WHERE NOT is_fallback
    UNION ALL
    SELECT product_id, 4, 'list_search', model
    FROM feed_products JOIN fetch_specs_search_list USING (product_name) WHERE NOT is_fallback
    UNION ALL
    SELECT product_id, 5, 'fallback', NULL FROM feed_products
)
SELECT product_id, arg_min(provider, rank) AS provider, arg_min_null(model, rank) AS model,
       (count(*) - 1)::INT AS providers_found
FROM offers
GROUP BY product_id
