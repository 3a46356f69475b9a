-- uses: missing_markers
WITH records (table_name, record) AS (
    SELECT 'feed_sales', to_json(r) FROM feed_sales r
    UNION ALL SELECT 'feed_warranty', to_json(r) FROM feed_warranty r
    UNION ALL SELECT 'feed_products', to_json(r) FROM feed_products r
    UNION ALL SELECT 'feed_stores', to_json(r) FROM feed_stores r
    UNION ALL SELECT 'feed_category', to_json(r) FROM feed_category r
    UNION ALL SELECT 'feed_customers', to_json(r) FROM feed_customers r
    UNION ALL SELECT 'feed_employees', to_json(r) FROM feed_employees r
), cells AS (
    SELECT table_name, column_name, record, record ->> column_name AS cell
    FROM information_schema.columns LEFT JOIN records USING (table_name)
    WHERE table_name GLOB 'feed_*' AND data_type = 'VARCHAR'
)
SELECT table_name, column_name, count(record) AS row_count, count(record) - count(cell) AS null_count,
       count(*) FILTER (cell SIMILAR TO '[\p{Z}\t-\r\x{85}]*') AS blank_count,
       count(marker) AS marker_count, count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INT AS max_length
FROM cells LEFT JOIN missing_markers ON cell = marker
GROUP BY table_name, column_name
