SELECT row_number() OVER (ORDER BY store_id) AS store_key, store_id, store_name, city, country
FROM feed_stores
