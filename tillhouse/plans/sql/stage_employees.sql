SELECT employee_index AS salesperson_id, first_name || ' ' || last_name AS employee_name,
       'Specialist' AS job_title, '1001' AS store_id
FROM feed_employees
