-- uses: warehouse_refresh, accepted_sales
WITH waiting (table_name, orphans) AS (
    SELECT 'fact_sales', (SELECT count(*) FROM feed_sales) - (SELECT count(*) FROM accepted_sales)
    UNION ALL SELECT 'fact_warranty', count(*) FROM feed_warranty ANTI JOIN accepted_sales USING (sale_id)
)
SELECT w.*, coalesce(orphans, 0) AS rows_waiting, 1 AS parts
FROM warehouse_refresh w LEFT JOIN waiting USING (table_name)
