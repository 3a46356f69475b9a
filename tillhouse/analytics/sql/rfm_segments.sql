-- uses: churn_features
WITH scored AS (
    SELECT customer_id, is_churn, count(*) OVER () AS n,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INT AS monetary_score
    FROM churn_features
)
SELECT customer_id, recency_score, frequency_score, monetary_score,
       concat(recency_score, frequency_score, monetary_score) AS segment, is_churn
FROM scored
