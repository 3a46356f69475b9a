SELECT row_number() OVER (ORDER BY sale_id NULLS FIRST, sale_date NULLS FIRST, store_id NULLS FIRST,
                                   product_id NULLS FIRST, quantity NULLS FIRST) AS sales_key,
       sale_id, sale_date, store_id, product_id, quantity
FROM feed_sales
