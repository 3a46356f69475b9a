SELECT sale_id, sale_date, store_id, product_id, quantity, customer_id, salesperson_id, landed_at
FROM feed_sales
QUALIFY 1 = row_number() OVER (
    PARTITION BY sale_id
    ORDER BY landed_at DESC, quantity DESC NULLS LAST, sale_date DESC NULLS LAST,
             store_id DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST,
             salesperson_id DESC NULLS LAST)
