-- uses: good_replies
-- All columns but the document's text.
WITH terms AS (
    SELECT DISTINCT product_name, replace(product_name, 'Kelvora ', '') AS search_term
    FROM feed_products
    WHERE product_name IS NOT NULL
), hits AS (
    SELECT request_key AS search_term, body ->> '$.data[0].Product.id' AS hit_key
    FROM good_replies
    WHERE route = 'envelope_search'
      AND (body ->> 'status') = 'success'
      AND json_exists(body, '$.data[0].Product.Model')
)
SELECT product_name, search_term, d.request_key AS detail_key, d.body IS NULL AS is_fallback,
       d.body ->> 'model' AS model,
       list_unique(list_concat(json_keys(d.body), ['csv_product_name_reference', 'source']))::INT
           AS key_count
FROM terms
LEFT JOIN hits USING (search_term)
LEFT JOIN good_replies d
    ON d.route = 'envelope_detail' AND d.request_key = hit_key AND json_type(d.body) = 'OBJECT'
