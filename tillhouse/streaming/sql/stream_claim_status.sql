SELECT claim_id, sale_id, claim_date, repair_status, count(*) OVER claim AS deliveries,
       min(landed_at) OVER claim AS first_landed, landed_at AS last_landed
FROM feed_warranty
WINDOW claim AS (PARTITION BY claim_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY claim_id
    ORDER BY landed_at DESC, repair_status DESC NULLS LAST, sale_id DESC NULLS LAST,
             claim_date DESC NULLS LAST)
