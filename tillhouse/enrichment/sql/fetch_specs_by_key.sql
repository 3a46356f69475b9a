-- uses: good_replies
-- All columns but the document's text.
SELECT product_id, product_name, body ->> '$.data.model' AS model, 'by_key' AS source,
       list_unique(json_keys(body, '$.data') || ['csv_product_name', 'source'])::INT AS key_count
FROM feed_products
JOIN good_replies ON route = 'by_key' AND request_key = spec_key
WHERE regexp_matches(spec_key, '[^\p{Z}\t-\r\x{85}]')
  AND (body -> 'status')::VARCHAR IN ('200', '200.0')
  AND len(json_keys(body, '$.data')) > 0
