-- uses: sales_upsert, date_readings, number_readings
WITH claims AS (
    FROM feed_warranty
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_id
        ORDER BY landed_at DESC, repair_status DESC NULLS LAST, sale_id DESC NULLS LAST, claim_date DESC NULLS LAST)
)
SELECT claim_id, c.sale_id, repair_status, product_id, store_id, sold.day AS sale_day, claimed.day AS claim_day,
       (sale_day + INTERVAL 24 MONTH)::DATE AS covered_until,
       CASE WHEN s.sale_id IS NULL THEN 'unknown_sale'
            WHEN q.number < 0 THEN 'returned'
            WHEN sale_day IS NULL OR claim_day IS NULL THEN 'undated'
            WHEN claim_day < sale_day THEN 'before_sale'
            WHEN claim_day > covered_until THEN 'expired'
            ELSE 'covered'
       END AS verdict
FROM claims c
LEFT JOIN sales_upsert s ON s.sale_id = c.sale_id
LEFT JOIN date_readings sold ON sold.raw = s.sale_date
LEFT JOIN date_readings claimed ON claimed.raw = c.claim_date
LEFT JOIN number_readings q ON q.raw = s.quantity
