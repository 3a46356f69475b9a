-- uses: number_readings
WITH times AS (
    SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS snapshot_no
    FROM (SELECT DISTINCT snapshot_ts FROM product_snapshots)
), islands AS (
    SELECT product_id, number, snapshot_ts, snapshot_no,
           snapshot_no - row_number() OVER (PARTITION BY product_id, number ORDER BY snapshot_no) AS run
    FROM product_snapshots JOIN times USING (snapshot_ts) LEFT JOIN number_readings ON raw = price
), runs AS (
    SELECT product_id, number, min(snapshot_ts) AS valid_from, max(snapshot_no) + 1 AS snapshot_no
    FROM islands
    GROUP BY product_id, number, run
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY valid_from))::INT AS version_no,
       number::DOUBLE AS price, valid_from, snapshot_ts AS valid_to, valid_to IS NULL AS is_current
FROM runs LEFT JOIN times USING (snapshot_no)
