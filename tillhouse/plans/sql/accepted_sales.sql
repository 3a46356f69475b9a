-- uses: date_readings, number_readings
SELECT s.sale_id, s.product_id, s.store_id, s.customer_id, s.salesperson_id, s.landed_at,
       d.day AS sale_day, coalesce(strftime(d.day, '%Y%m%d')::INT, 0) AS date_key,
       p.product_name, p.category_id, coalesce(t.country, 'Unknown') AS country,
       coalesce(q.number, 0) AS units, coalesce(c.number, 0) AS unit_price,
       units * unit_price AS amount
FROM feed_sales s
JOIN feed_products p USING (product_id)
JOIN feed_stores t USING (store_id)
LEFT JOIN date_readings d ON d.raw = s.sale_date
LEFT JOIN number_readings q ON q.raw = s.quantity
LEFT JOIN number_readings c ON c.raw = p.price
