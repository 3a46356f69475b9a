-- uses: dated_sales
SELECT customer_id, max(sale_day) AS last_purchase_date, count(*) AS frequency,
       sum(amount)::DOUBLE AS monetary,
       (max(last_purchase_date) OVER () - last_purchase_date)::INT AS recency_days,
       (recency_days > 7)::INT AS is_churn
FROM dated_sales JOIN feed_customers USING (customer_id)
GROUP BY customer_id
