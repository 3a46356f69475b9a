-- uses: accepted_sales, product_profiles
-- All columns but the model's scores.
SELECT sale_id, product_id, p.* EXCLUDE (product_id, doc_id, product_name)
FROM accepted_sales JOIN product_profiles p USING (product_id)
