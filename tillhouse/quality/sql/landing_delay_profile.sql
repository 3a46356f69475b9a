-- uses: date_readings
SELECT feed, (landed_at::DATE - day)::INT AS delay_days, count(*) AS row_count,
       sum(row_count) OVER (PARTITION BY feed ORDER BY delay_days)
           / sum(row_count) OVER (PARTITION BY feed) AS landed_share
FROM (SELECT 'sales' AS feed, sale_date AS raw, landed_at FROM feed_sales
      UNION ALL SELECT 'warranty', claim_date, landed_at FROM feed_warranty)
JOIN date_readings USING (raw)
GROUP BY feed, delay_days
