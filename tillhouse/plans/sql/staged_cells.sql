-- uses: missing_cells
-- Every cell of the seven staged feeds; an empty feed has one row per column, without a record.
WITH employees AS (
    SELECT employee_index::VARCHAR AS salesperson_id,
           CASE WHEN first_name NOT IN (FROM missing_cells) AND last_name NOT IN (FROM missing_cells)
                THEN first_name || ' ' || last_name END AS employee_name,
           'Specialist' AS job_title, '1001' AS store_id
    FROM feed_employees
), customers AS (
    SELECT customer_id, full_name AS customer_name, age AS age_group, credit_score AS membership_status
    FROM feed_customers
), records (table_name, record) AS (
    SELECT 'stg_sales', to_json(r) FROM feed_sales r
    UNION ALL SELECT 'stg_warranty', to_json(r) FROM feed_warranty r
    UNION ALL SELECT 'stg_products', to_json(r) FROM feed_products r
    UNION ALL SELECT 'stg_stores', to_json(r) FROM feed_stores r
    UNION ALL SELECT 'stg_category', to_json(r) FROM feed_category r
    UNION ALL SELECT 'stg_customers', to_json(r) FROM customers r
    UNION ALL SELECT 'stg_employees', to_json(r) FROM employees r
), layout (table_name, names) AS (
    VALUES ('stg_sales', 'sale_id sale_date store_id product_id quantity customer_id salesperson_id'),
           ('stg_warranty', 'claim_id claim_date sale_id repair_status'),
           ('stg_products', 'product_id product_name category_id price spec_key'),
           ('stg_stores', 'store_id store_name city country'),
           ('stg_category', 'category_id category_name'),
           ('stg_customers', 'customer_id customer_name age_group membership_status'),
           ('stg_employees', 'salesperson_id employee_name job_title store_id')
), cells AS (
    SELECT table_name, column_name, record, record ->> column_name AS cell
    FROM (SELECT table_name, unnest(string_split(names, ' ')) AS column_name FROM layout)
    LEFT JOIN records USING (table_name)
)
SELECT table_name, column_name, record, if(cell NOT IN (FROM missing_cells), cell, NULL) AS cell FROM cells
