-- uses: accepted_sales, dim_product
WITH stored AS (
    SELECT s.sale_day, s.store_id, p.category_id, s.units, s.amount, c.customer_id, count(*) OVER () AS stored_rows
    FROM accepted_sales s JOIN dim_product p USING (product_id)
    LEFT JOIN feed_customers c ON c.customer_id = s.customer_id
)
SELECT sale_day AS full_date, store_id, category_id, dayname(sale_day) AS day_name, country, category_name,
       count(*) AS sale_rows, sum(units)::DOUBLE AS units, sum(amount)::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS buyers, stored_rows, stored_rows AS max_sales_key
FROM stored JOIN feed_stores USING (store_id) LEFT JOIN feed_category USING (category_id)
WHERE year(sale_day) = 2024 AND monthname(sale_day) = 'November'
GROUP BY sale_day, store_id, category_id, country, category_name, stored_rows
