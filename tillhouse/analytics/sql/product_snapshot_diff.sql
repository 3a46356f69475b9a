WITH steps AS (
    SELECT snapshot_ts AS later, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS earlier
    FROM (SELECT DISTINCT snapshot_ts FROM product_snapshots)
    QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT product_id, later, o.snapshot_ts AS was, n.snapshot_ts AS now,
           o.price AS old_price, n.price AS new_price,
           concat_ws(',', CASE WHEN o.product_name IS DISTINCT FROM n.product_name THEN 'product_name' END,
                          CASE WHEN o.category_id IS DISTINCT FROM n.category_id THEN 'category_id' END,
                          CASE WHEN o.price IS DISTINCT FROM n.price THEN 'price' END,
                          CASE WHEN o.spec_key IS DISTINCT FROM n.spec_key THEN 'spec_key' END) AS names
    FROM (FROM product_snapshots JOIN steps ON snapshot_ts = earlier) o
    FULL JOIN (FROM product_snapshots JOIN steps ON snapshot_ts = later) n USING (product_id, later)
)
SELECT product_id, later AS snapshot_ts,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       CASE WHEN change_type = 'changed' THEN names END AS changed_columns, old_price, new_price
FROM compared
WHERE change_type <> 'changed' OR names <> ''
