-- uses: fact_sales, date_readings
-- All columns but the two keys.
SELECT w.claim_id, coalesce(strftime(d.day, '%Y%m%d')::INT, 0) AS date_key, w.sale_id,
       s.date_key AS sale_date_key, w.repair_status
FROM feed_warranty w
JOIN fact_sales s USING (sale_id)
LEFT JOIN date_readings d ON d.raw = w.claim_date
