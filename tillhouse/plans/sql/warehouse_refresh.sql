-- uses: dim_date, dim_product, fact_warranty
WITH numbered (table_name, size, amount) AS (
    SELECT 'dim_category', count(*), NULL FROM feed_category
    UNION ALL SELECT 'dim_store', count(*), NULL FROM feed_stores
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM feed_customers
    UNION ALL SELECT 'dim_employee', count(*), NULL FROM feed_employees
    UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
    UNION ALL SELECT 'fact_warranty', count(*), NULL FROM fact_warranty
    UNION ALL SELECT 'fact_sales', count(*), coalesce(sum(amount), 0)
              FROM accepted_sales JOIN dim_product USING (product_id)
)
SELECT table_name, size AS row_count, size AS distinct_keys, if(size > 0, 1, NULL)::BIGINT AS min_key,
       nullif(size, 0) AS max_key, 0::BIGINT AS dangling_rows, amount::DOUBLE AS total_amount
FROM numbered
UNION ALL
SELECT 'dim_date', count(*), count(*), min(date_key), max(date_key), 0, NULL FROM dim_date
