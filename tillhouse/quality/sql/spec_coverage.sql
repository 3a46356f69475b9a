-- uses: dim_product
SELECT c.category_id, c.category_name, count(DISTINCT product_id) AS products,
       count(DISTINCT product_id) FILTER (regexp_matches(spec_key, '[^\p{Z}\t-\r\x{85}]')) AS with_key,
       count(DISTINCT product_id) FILTER (doc_id IS NOT NULL) AS with_document,
       count(DISTINCT product_id) FILTER (spec_chipset IS NOT NULL) AS with_chipset,
       with_chipset / nullif(products, 0) AS coverage
FROM feed_category c
LEFT JOIN dim_product p ON p.category_id = c.category_id
LEFT JOIN feed_products USING (product_id)
GROUP BY c.category_id, c.category_name
