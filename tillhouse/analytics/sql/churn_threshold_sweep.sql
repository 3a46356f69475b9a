-- uses: churn_features
SELECT threshold_days, count(*) FILTER (recency_days > threshold_days) AS churned, churned / count(*) AS churn_rate
FROM churn_features, (SELECT unnest(range(max(recency_days) + 1))::INT AS threshold_days FROM churn_features)
GROUP BY threshold_days
