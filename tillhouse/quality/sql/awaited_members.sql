-- uses: accepted_sales, dim_product
WITH sold AS (
    SELECT customer_id, salesperson_id AS employee_index FROM accepted_sales JOIN dim_product USING (product_id)
), unknown(dimension, member_id, awaited_by) AS (
    SELECT 'dim_customer', customer_id::VARCHAR, 'fact_sales' FROM sold ANTI JOIN feed_customers USING (customer_id)
    UNION ALL
    SELECT 'dim_employee', employee_index::VARCHAR, 'fact_sales' FROM sold ANTI JOIN feed_employees USING (employee_index)
    UNION ALL
    SELECT 'dim_category', f.category_id, 'dim_product' FROM feed_products f JOIN dim_product d USING (product_id)
    WHERE d.category_id IS NULL
    UNION ALL
    SELECT 'dim_store', '1001', 'dim_employee' FROM feed_employees WHERE '1001' NOT IN (SELECT store_id FROM feed_stores)
    UNION ALL
    SELECT 'dim_store', store_id, 'waiting_sales' FROM feed_sales ANTI JOIN feed_stores USING (store_id)
    UNION ALL
    SELECT 'dim_product', product_id, 'waiting_sales' FROM feed_sales ANTI JOIN feed_products USING (product_id)
)
SELECT *, count(*) AS row_count FROM unknown WHERE member_id IS NOT NULL GROUP BY ALL
