-- uses: dated_sales
WITH sold AS (
    SELECT sale_id, min(sale_day) AS first_day, date_diff('month', first_day, max(first_day) OVER ()) AS reached
    FROM dated_sales
    GROUP BY sale_id
), claimed AS (
    SELECT sale_id, greatest(min(date_diff('month', first_day, day)), 0) AS claim_age
    FROM sold JOIN feed_warranty USING (sale_id) JOIN date_readings ON raw = claim_date
    GROUP BY sale_id
), aged AS (
    SELECT first_day, claim_age, unnest(range(reached + 1))::INT AS months_since FROM sold LEFT JOIN claimed USING (sale_id)
)
SELECT date_trunc('quarter', first_day)::DATE AS sale_quarter, months_since,
       count(*) FILTER (claim_age = months_since) AS first_claims, count(*) AS sales,
       count(*) FILTER (claim_age <= months_since) / sales AS claimed_share
FROM aged
GROUP BY sale_quarter, months_since
