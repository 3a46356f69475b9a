-- uses: stage_specs, extract_specs, number_readings
SELECT row_number() OVER (ORDER BY p.product_id, d.doc_id) AS product_key, p.product_id, d.doc_id,
       p.product_name, n.number::DOUBLE AS price, x.* EXCLUDE (doc_id), c.category_id
FROM feed_products p
LEFT JOIN stage_specs d ON d.csv_product_name = p.product_name
LEFT JOIN extract_specs x ON x.doc_id = d.doc_id
LEFT JOIN number_readings n ON n.raw = p.price
LEFT JOIN feed_category c ON c.category_id = p.category_id
