-- uses: dated_sales
WITH stamped AS (
    SELECT *, (SELECT max(snapshot_ts) FROM product_snapshots h
               WHERE h.product_id = s.product_id AND h.snapshot_ts::DATE <= s.sale_day) AS snapshot_ts
    FROM dated_sales s
), priced AS (
    SELECT s.*, if(snapshot_ts IS NULL, unit_price, coalesce(number, 0)) AS historic
    FROM stamped s
    LEFT JOIN product_snapshots USING (product_id, snapshot_ts)
    LEFT JOIN number_readings ON raw = price
)
SELECT sale_id, product_id, sale_day, snapshot_ts AS priced_at, units::DOUBLE AS quantity,
       unit_price::DOUBLE AS current_price, historic::DOUBLE AS historic_price,
       (amount - units * historic)::DOUBLE AS overstatement
FROM priced
