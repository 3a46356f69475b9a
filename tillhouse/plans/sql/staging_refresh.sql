-- uses: staged_cells, stage_specs
SELECT table_name, column_name, count(record) AS row_count, count(record) - count(cell) AS null_count,
       coalesce(sum(length(cell)), 0)::BIGINT AS char_count
FROM staged_cells
GROUP BY table_name, column_name
UNION ALL
SELECT 'stg_specs_raw', 'csv_product_name', count(*), 0,
       coalesce(sum(length(csv_product_name)), 0)::BIGINT
FROM stage_specs
