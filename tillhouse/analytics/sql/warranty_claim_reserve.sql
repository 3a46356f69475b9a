-- uses: dated_sales
WITH sold AS (
    SELECT sale_id, sale_day, coalesce(category_id, 'Unknown') AS category_id, greatest(unit_price, 0)::DOUBLE AS cost
    FROM dated_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY sale_day, product_id) = 1
), claimed AS (
    SELECT sale_id, greatest(min(date_diff('month', sale_day, day)), 0) AS claim_age
    FROM sold JOIN feed_warranty USING (sale_id) JOIN date_readings ON raw = claim_date
    GROUP BY sale_id
), aged AS (
    SELECT *, unnest(range(24)) AS age, date_diff('month', sale_day, (SELECT max(sale_day) FROM sold)) AS reached
    FROM sold LEFT JOIN claimed USING (sale_id)
), pattern AS (
    SELECT category_id, age, count(*) FILTER (claim_age = age) / count(*) AS rate
    FROM aged
    WHERE age <= reached
    GROUP BY category_id, age
)
SELECT category_id, date_trunc('quarter', sale_day)::DATE AS sale_quarter, count(*) FILTER (age = 0) AS sales,
       count(*) FILTER (claim_age = age AND age <= reached) AS claims_so_far,
       coalesce(fsum(rate) FILTER (age > reached), 0) AS expected_claims,
       coalesce(fsum(rate * cost) FILTER (age > reached), 0) AS reserve,
       count(*) FILTER (claim_age = age AND age > reached) AS later_claims
FROM aged LEFT JOIN pattern USING (category_id, age)
GROUP BY category_id, sale_quarter
