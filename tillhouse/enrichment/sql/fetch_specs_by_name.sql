-- All columns but the document's text.
SELECT product_name, entry ->> 'model' AS model, 'catalogue' AS source,
       list_unique(json_keys(entry) || ['csv_reference', 'source'])::INT AS key_count
FROM (SELECT product_name, try_cast(raw_content AS JSON) AS entry FROM spec_catalogue)
SEMI JOIN feed_products USING (product_name)
WHERE len(json_keys(entry)) > 0
