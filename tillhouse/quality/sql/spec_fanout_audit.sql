-- uses: stage_specs, accepted_sales
WITH multiplied AS (
    SELECT product_id, product_name, count(*) AS documents
    FROM feed_products JOIN stage_specs ON csv_product_name = product_name
    GROUP BY ALL
    HAVING documents > 1
)
SELECT product_id, m.product_name, documents, count(sale_id) AS sale_rows,
       sale_rows * (documents - 1) AS extra_rows,
       coalesce(sum(amount * (documents - 1)), 0)::DOUBLE AS extra_amount
FROM multiplied m LEFT JOIN accepted_sales USING (product_id)
GROUP BY product_id, m.product_name, documents
