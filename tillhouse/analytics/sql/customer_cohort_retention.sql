-- uses: purchases
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(sale_day))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM purchases
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, sale_day)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM purchases JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
