SELECT DISTINCT sale_id, sale_date, store_id, product_id, quantity, customer_id, salesperson_id
FROM feed_sales
