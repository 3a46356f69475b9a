-- uses: churn_features
SELECT count(*) AS customers, avg(recency_days) AS mean_days, stddev_samp(recency_days) AS std_days,
       min(recency_days) AS min_days, quantile_cont(recency_days, 0.25) AS p25,
       quantile_cont(recency_days, 0.5) AS p50, quantile_cont(recency_days, 0.75) AS p75,
       max(recency_days) AS max_days
FROM churn_features
