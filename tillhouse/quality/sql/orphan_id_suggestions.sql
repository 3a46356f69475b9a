WITH ids (column_name, id, is_known) AS (
    SELECT 'product_id', product_id, true FROM feed_products
    UNION ALL SELECT 'store_id', store_id, true FROM feed_stores
    UNION ALL SELECT 'product_id', product_id, false FROM feed_sales
    UNION ALL SELECT 'store_id', store_id, false FROM feed_sales
), counted AS (
    SELECT column_name, id, bool_or(is_known) AS is_known, count(*) AS uses,
           upper(regexp_replace(id, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')) AS plain_id
    FROM ids
    WHERE id IS NOT NULL
    GROUP BY column_name, id
)
SELECT column_name, bad.id AS bad_id, bad.uses AS sale_rows,
       if(count(*) = 1, min(good.id), NULL) AS suggested_id
FROM (FROM counted WHERE NOT is_known) bad
LEFT JOIN (FROM counted WHERE is_known) good USING (column_name, plain_id)
GROUP BY column_name, bad.id, bad.uses
