-- uses: dated_sales
SELECT sale_day, country, count(*) AS sale_rows,
       count(*) FILTER (landed_at::DATE - sale_day > 1) AS late_rows, sum(amount)::DOUBLE AS revenue
FROM dated_sales
GROUP BY sale_day, country
