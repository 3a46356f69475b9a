-- uses: date_readings
SELECT raw AS raw_date, count(*) AS row_count, day AS full_date,
       coalesce(strftime(day, '%Y%m%d')::INT, 0) AS date_key,
       coalesce(day <> month_first, false) AS is_ambiguous
FROM (SELECT sale_date AS raw FROM feed_sales UNION ALL SELECT claim_date FROM feed_warranty)
LEFT JOIN date_readings USING (raw)
WHERE raw IS NOT NULL
GROUP BY raw, day, month_first
