-- uses: dated_sales
SELECT DISTINCT customer_id, sale_day FROM dated_sales JOIN feed_customers USING (customer_id)
