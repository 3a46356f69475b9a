-- uses: accepted_sales
SELECT * FROM accepted_sales WHERE sale_day IS NOT NULL
