-- uses: accepted_sales, product_profiles
-- All columns but the sale's key.
SELECT sale_id, units::DOUBLE AS quantity, unit_price::DOUBLE AS unit_price,
       p.* EXCLUDE (product_id, doc_id), (claim_id IS NOT NULL)::INT AS is_claim
FROM accepted_sales
JOIN product_profiles p USING (product_id)
LEFT JOIN feed_warranty USING (sale_id)
