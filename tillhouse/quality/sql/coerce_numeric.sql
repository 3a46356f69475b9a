-- uses: number_readings
SELECT column_name, raw AS raw_text, count(*) AS row_count, number IS NOT NULL AS is_number,
       coalesce(number, 0)::DOUBLE AS coerced
FROM (SELECT 'quantity' AS column_name, quantity AS raw FROM feed_sales
      UNION ALL SELECT 'price', price FROM feed_products)
LEFT JOIN number_readings USING (raw)
WHERE raw IS NOT NULL
GROUP BY column_name, raw, number
