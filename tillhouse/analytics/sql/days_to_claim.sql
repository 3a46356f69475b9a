-- uses: dated_sales
WITH sold AS (
    SELECT DISTINCT sale_id, product_id, category_id, sale_day
    FROM dated_sales JOIN feed_category USING (category_id)
), claimed AS (
    SELECT DISTINCT claim_id, sale_id, day FROM feed_warranty JOIN date_readings ON raw = claim_date
), lags AS (
    SELECT category_id, CASE WHEN day >= sale_day THEN day - sale_day END AS lag
    FROM sold JOIN claimed USING (sale_id)
)
SELECT category_id, count(*) AS pairs, count(*) - count(lag) AS early_pairs, avg(lag) AS mean_days,
       quantile_cont(lag, 0.5) AS median_days, quantile_cont(lag, 0.9) AS p90_days,
       avg((lag <= 365)::INT) AS within_year
FROM lags
GROUP BY category_id
