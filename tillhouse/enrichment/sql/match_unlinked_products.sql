WITH words AS (
    SELECT product_name,
           unnest(list_distinct(regexp_extract_all(lower(product_name), '[\p{L}\p{N}]+'))) AS word
    FROM (SELECT product_name FROM feed_products UNION SELECT product_name FROM spec_catalogue)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS size,
           product_name IN (SELECT product_name FROM spec_catalogue) AS is_listed
    FROM words
    WHERE word <> 'kelvora'
), pairs AS (
    SELECT p.product_name, c.product_name AS catalogue_name,
           count(*) / (p.size + c.size - count(*)) AS score
    FROM sized p JOIN sized c USING (word)
    WHERE c.is_listed AND NOT p.is_listed
    GROUP BY p.product_name, c.product_name, p.size, c.size
)
SELECT product_name, first(catalogue_name ORDER BY score DESC, catalogue_name) AS catalogue_name,
       max(score) AS similarity, count(*) AS candidates
FROM pairs
WHERE score >= 0.65
GROUP BY product_name
