SELECT product_id, row_number() OVER (ORDER BY min(snapshot_ts), product_id) AS product_key,
       arg_max_null(product_name, snapshot_ts) AS product_name,
       arg_max_null(category_id, snapshot_ts) AS category_id,
       arg_max_null(price, snapshot_ts) AS price,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       max(snapshot_ts) = max(max(snapshot_ts)) OVER () AS is_active
FROM product_snapshots
GROUP BY product_id
