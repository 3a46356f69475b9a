-- uses: dated_sales
WITH described AS (
    SELECT year(sale_day)::INT AS year, quarter(sale_day)::INT AS quarter,
           coalesce(category_name, 'Unknown') AS category_name, country, units, amount
    FROM dated_sales LEFT JOIN feed_category USING (category_id)
)
SELECT (4 - bit_count(grouping(year, quarter, category_name, country)))::INT AS depth,
       year, quarter, category_name, country,
       count(*) AS sale_rows, sum(units)::DOUBLE AS units, sum(amount)::DOUBLE AS revenue
FROM described
GROUP BY ROLLUP (year, quarter, category_name, country)
HAVING sale_rows > 0
