-- uses: purchases
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(sale_day)), max(sale_day)::TIMESTAMP, INTERVAL 1 MONTH))) AS month_end
    FROM purchases
), recencies AS (
    SELECT month_end, month_end - max(sale_day) AS recency
    FROM month_ends JOIN purchases ON sale_day <= month_end
    GROUP BY month_end, customer_id
)
SELECT month_end, count(*) AS customers,
       count(*) FILTER (recency > 7) AS churned_7d, count(*) FILTER (recency > 90) AS churned_90d,
       churned_7d / customers AS rate_7d, churned_90d / customers AS rate_90d
FROM recencies
GROUP BY month_end
