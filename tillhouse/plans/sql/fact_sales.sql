-- uses: accepted_sales, dim_product
-- All columns but the key.
SELECT s.sale_id, s.date_key, s.product_id, s.store_id, c.customer_id,
       e.employee_index AS salesperson_id, s.units::DOUBLE AS quantity,
       s.unit_price::DOUBLE AS unit_price, s.amount::DOUBLE AS total_amount
FROM accepted_sales s
JOIN dim_product USING (product_id)
LEFT JOIN feed_customers c ON c.customer_id = s.customer_id
LEFT JOIN feed_employees e ON e.employee_index = s.salesperson_id
