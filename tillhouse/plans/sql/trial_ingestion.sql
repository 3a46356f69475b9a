-- uses: fetch_specs_by_key, staged_products
WITH sizes (feed, row_count) AS (
    SELECT 'sales', count(*) FROM feed_sales
    UNION ALL SELECT 'products', count(*) FROM feed_products
    UNION ALL SELECT 'warranty', count(*) FROM feed_warranty
    UNION ALL SELECT 'customers', count(*) FROM feed_customers
    UNION ALL SELECT 'employees', count(*) FROM feed_employees
    UNION ALL SELECT 'stores', count(*) FROM feed_stores
    UNION ALL SELECT 'category', count(*) FROM feed_category
    UNION ALL SELECT 'keyed_specs', count(spec_key)
              FROM fetch_specs_by_key JOIN staged_products USING (product_id)
)
SELECT feed, '20250102_040000' AS stamp,
       if(feed = 'keyed_specs' AND row_count = 0, 'skipped', 'landed') AS status, row_count
FROM sizes
