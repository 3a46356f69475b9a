-- uses: good_replies, empty_json
-- All columns but the document's text.
WITH terms AS (
    SELECT DISTINCT product_name,
           replace(replace(product_name, 'Kelvora ', ''), ' ', '+') AS search_term
    FROM feed_products
    WHERE product_name IS NOT NULL
), hits AS (
    SELECT request_key AS search_term,
           CASE WHEN (body -> '$[0].id')::VARCHAR NOT IN (FROM empty_json) THEN body ->> '$[0].id'
                WHEN (body -> '$[0].slug')::VARCHAR NOT IN (FROM empty_json) THEN body ->> '$[0].slug'
           END AS hit_key
    FROM good_replies
    WHERE route = 'list_search'
)
SELECT product_name, search_term, d.request_key AS detail_key, d.body IS NULL AS is_fallback,
       d.body ->> 'model' AS model,
       list_unique(list_concat(json_keys(d.body), ['csv_reference', 'source_api']))::INT AS key_count
FROM terms
LEFT JOIN hits USING (search_term)
LEFT JOIN good_replies d
    ON d.route = 'list_detail' AND d.request_key = hit_key AND json_type(d.body) = 'OBJECT'
