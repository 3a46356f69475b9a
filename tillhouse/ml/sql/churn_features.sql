-- uses: dated_sales, dim_product
SELECT customer_id, age AS age_group, credit_score AS membership_status,
       max(sale_day) AS last_purchase_date, count(*) AS frequency, sum(amount)::DOUBLE AS monetary,
       monetary / frequency AS avg_spend,
       (max(last_purchase_date) OVER () - last_purchase_date)::INT AS recency_days,
       (recency_days > 7)::INT AS is_churn
FROM dated_sales
JOIN dim_product USING (product_id)
JOIN feed_customers USING (customer_id)
GROUP BY customer_id, age, credit_score
