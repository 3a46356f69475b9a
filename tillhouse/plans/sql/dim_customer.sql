SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
       full_name AS customer_name, age AS age_group, credit_score AS membership_status
FROM feed_customers
