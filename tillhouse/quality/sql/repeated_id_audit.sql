WITH deliveries (feed, record_id, version, landed_at) AS (
    SELECT 'sales', sale_id,
           json_array(sale_date, store_id, product_id, quantity, customer_id, salesperson_id), landed_at
    FROM feed_sales
    UNION ALL
    SELECT 'warranty', claim_id, json_array(claim_date, sale_id, repair_status), landed_at
    FROM feed_warranty
), compared AS (
    SELECT *, count(DISTINCT version) OVER (PARTITION BY feed, record_id, landed_at) AS rivals
    FROM deliveries
)
SELECT feed, record_id, count(*) AS row_count, count(DISTINCT version) AS versions,
       count(DISTINCT landed_at) AS landings,
       CASE WHEN max(rivals) > 1 THEN 'conflict' WHEN versions > 1 THEN 'corrected'
            WHEN landings > 1 THEN 'resent' ELSE 'copy' END AS kind
FROM compared
GROUP BY feed, record_id
HAVING row_count > 1
