-- uses: date_readings
SELECT DISTINCT strftime(day, '%Y%m%d')::INT AS date_key, day AS full_date, dayname(day) AS day_name,
       monthname(day) AS month_name, year(day)::INT AS year, quarter(day)::INT AS quarter,
       isodow(day) >= 6 AS is_weekend
FROM date_readings
