-- uses: warranty_features
WITH levels AS (
    SELECT DISTINCT
           unnest(['spec_chipset', 'spec_ram', 'spec_storage', 'spec_battery', 'category_name']) AS input,
           unnest([spec_chipset, spec_ram, spec_storage, spec_battery, category_name]) AS level,
           unnest(range(5)) AS input_no
    FROM warranty_features
)
SELECT (row_number() OVER (ORDER BY input_no, level) - 1)::INT AS slot, input || '_' || level AS feature
FROM (FROM levels QUALIFY level > min(level) OVER (PARTITION BY input))
