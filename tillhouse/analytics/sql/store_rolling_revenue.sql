-- uses: dated_sales
WITH daily AS (SELECT store_id, sale_day, sum(amount) AS revenue FROM dated_sales GROUP BY ALL)
SELECT d.store_id, d.sale_day, d.revenue::DOUBLE AS revenue,
       (sum(e.revenue) FILTER (d.sale_day - e.sale_day < 7))::DOUBLE AS revenue_7d,
       sum(e.revenue)::DOUBLE AS revenue_28d, count(*)::INT AS active_days_28d
FROM daily d
JOIN daily e ON e.store_id = d.store_id AND e.sale_day BETWEEN d.sale_day - 27 AND d.sale_day
GROUP BY d.store_id, d.sale_day, d.revenue
