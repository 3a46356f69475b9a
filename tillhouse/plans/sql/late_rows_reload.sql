-- uses: dated_sales
SELECT sale_day, store_id, count(*) AS sale_rows, sum(amount)::DOUBLE AS revenue,
       max(max(landed_at)) OVER (PARTITION BY sale_day) >= TIMESTAMP '2024-12-01' AS rewritten
FROM dated_sales
GROUP BY sale_day, store_id
