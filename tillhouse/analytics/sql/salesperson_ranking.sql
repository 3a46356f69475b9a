-- uses: accepted_sales
SELECT employee_index AS salesperson_id, count(sale_id) AS sale_rows,
       count(DISTINCT customer_id) AS customers, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       rank() OVER (ORDER BY coalesce(sum(amount), 0) DESC) AS place
FROM feed_employees
LEFT JOIN accepted_sales s ON s.salesperson_id = employee_index
GROUP BY employee_index
