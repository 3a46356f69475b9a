-- uses: accepted_sales
SELECT 'sales' AS feed, sale_id AS record_id, 'unknown_product' AS reason, product_id AS bad_id
FROM feed_sales ANTI JOIN feed_products USING (product_id)
UNION ALL
SELECT 'sales', sale_id, 'unknown_store', store_id
FROM feed_sales SEMI JOIN feed_products USING (product_id) ANTI JOIN feed_stores USING (store_id)
UNION ALL
SELECT 'warranty', claim_id, 'unknown_sale', sale_id
FROM feed_warranty ANTI JOIN feed_sales USING (sale_id)
UNION ALL
SELECT 'warranty', claim_id, 'sale_dropped', sale_id
FROM feed_warranty SEMI JOIN feed_sales USING (sale_id) ANTI JOIN accepted_sales USING (sale_id)
