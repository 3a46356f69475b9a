SELECT claim_id, w.sale_id, repair_status, s.sale_id IS NOT NULL AS is_matched, product_id,
       w.landed_at < s.landed_at AS claim_first
FROM feed_warranty w
LEFT JOIN feed_sales s ON s.sale_id = w.sale_id
