-- uses: dated_sales
SELECT country, year,
       (row_number() OVER (PARTITION BY country, year ORDER BY sum(amount) DESC, product_id))::INT
           AS place,
       product_id, product_name, sum(units)::DOUBLE AS units, sum(amount)::DOUBLE AS revenue
FROM (SELECT *, year(sale_day)::INT AS year FROM dated_sales)
GROUP BY country, year, product_id, product_name
QUALIFY place <= 5
