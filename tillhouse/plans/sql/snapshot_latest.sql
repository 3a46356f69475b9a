WITH patterns (feed, preference, pattern) AS (
    VALUES ('sales', 1, 'sales*.csv'), ('products', 1, 'products*.csv'),
           ('warranty', 1, 'warranty*.csv'), ('stores', 1, 'stores*.csv'),
           ('specs', 1, 'keyed_specs*.json'), ('specs', 2, 'search_specs*.json')
), candidates AS (
    SELECT folder, feed, file_name, modified_at
    FROM lake_files JOIN patterns ON file_name GLOB pattern
    QUALIFY preference = min(preference) OVER (PARTITION BY folder, feed)
), wanted AS (
    SELECT DISTINCT folder, unnest(['sales', 'products', 'warranty', 'stores', 'specs']) AS feed
    FROM lake_files
)
SELECT folder, feed, count(file_name)::INT AS candidates, max(file_name) AS by_name,
       first(file_name ORDER BY modified_at DESC, file_name DESC) AS by_time
FROM wanted LEFT JOIN candidates USING (folder, feed)
GROUP BY folder, feed
