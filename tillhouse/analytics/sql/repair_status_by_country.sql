-- uses: accepted_sales, stream_claim_status
SELECT country, status AS repair_status, count(DISTINCT claim_id) AS claims,
       claims / sum(claims) OVER (PARTITION BY country) AS share
FROM (SELECT *, coalesce(repair_status, 'Unknown') AS status FROM stream_claim_status)
JOIN accepted_sales USING (sale_id)
GROUP BY country, status
