-- Every distinct quantity or price text that is a number, with that number.
WITH texts AS (
    SELECT quantity AS raw FROM feed_sales
    UNION SELECT price FROM feed_products
    UNION SELECT price FROM product_snapshots
)
SELECT raw, try_cast(raw AS DECIMAL(12, 2))::DECIMAL(19, 2) AS number
FROM texts
WHERE raw SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AND number IS NOT NULL
