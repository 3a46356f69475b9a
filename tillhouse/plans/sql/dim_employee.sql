-- uses: stage_employees
SELECT row_number() OVER (ORDER BY salesperson_id) AS employee_key, salesperson_id, employee_name,
       job_title, t.store_id
FROM stage_employees e
LEFT JOIN feed_stores t ON t.store_id = e.store_id
