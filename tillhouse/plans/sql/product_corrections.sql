-- uses: number_readings
WITH pairs AS (
    SELECT product_id, o.product_name AS old_name, n.product_name AS new_name,
           (SELECT number FROM number_readings WHERE raw = o.price) AS old_price,
           (SELECT number FROM number_readings WHERE raw = n.price) AS new_price
    FROM product_snapshots o JOIN feed_products n USING (product_id)
    WHERE snapshot_ts = (SELECT min(snapshot_ts) FROM product_snapshots)
), compared (member_id, attribute, "old", "new") AS (
    SELECT product_id, 'product_name', old_name, new_name FROM pairs
    UNION ALL SELECT product_id, 'price', old_price::VARCHAR, new_price::VARCHAR FROM pairs
)
SELECT 1 AS correction_no, 'dim_product' AS dimension, * FROM compared WHERE "old" IS DISTINCT FROM "new"
