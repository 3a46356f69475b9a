-- uses: dated_sales
WITH yearly AS (
    SELECT store_id, year(sale_day)::INT AS year, sum(amount) AS revenue,
           count(*) FILTER (isodow(sale_day) >= 6) / count(*) AS weekend_share
    FROM dated_sales
    GROUP BY ALL
)
SELECT y.store_id, y.year, y.revenue::DOUBLE AS revenue, y.weekend_share,
       p.revenue::DOUBLE AS previous_revenue,
       CASE WHEN p.revenue > 0 THEN (y.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS growth
FROM yearly y
LEFT JOIN yearly p ON p.store_id = y.store_id AND p.year = y.year - 1
