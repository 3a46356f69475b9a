-- uses: dim_product
SELECT product_id, doc_id,
       coalesce(COLUMNS('product_name|spec_(chipset|ram|storage|battery)|category_name'), 'Unknown')
FROM dim_product JOIN feed_category USING (category_id)
