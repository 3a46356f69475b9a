SELECT row_number() OVER (ORDER BY category_id) AS category_key, category_id, category_name
FROM feed_category
