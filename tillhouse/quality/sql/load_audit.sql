-- uses: fact_sales, fact_warranty
WITH counts (table_name, rows_read, accepted, rows_loaded, rows_undated) AS (
    SELECT 'fact_sales', (SELECT count(*) FROM feed_sales), (SELECT count(*) FROM accepted_sales),
           count(*), count(*) FILTER (date_key = 0)
    FROM fact_sales
    UNION ALL
    SELECT 'fact_warranty', (SELECT count(*) FROM feed_warranty),
           (SELECT count(*) FROM feed_warranty SEMI JOIN accepted_sales USING (sale_id)),
           count(*), count(*) FILTER (date_key = 0)
    FROM fact_warranty
)
SELECT table_name, rows_read, rows_read - accepted AS rows_dropped,
       rows_loaded - accepted AS rows_added, rows_loaded, rows_undated
FROM counts
