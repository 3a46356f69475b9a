WITH RECURSIVE traits AS (
    FROM (UNPIVOT (SELECT product_id, product_name, spec_key FROM feed_products)
          ON product_name, spec_key INTO NAME trait VALUE text)
    WHERE regexp_matches(text, '[^\p{Z}\t-\r\x{85}]')
), links AS (
    SELECT a.product_id AS relative, b.product_id AS next
    FROM traits a JOIN traits b USING (trait, text)
), reached (product_id, relative) AS (
    SELECT product_id, product_id FROM feed_products
    UNION
    SELECT product_id, next FROM reached JOIN links USING (relative)
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size
FROM reached
GROUP BY product_id
