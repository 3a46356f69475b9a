-- uses: missing_cells
SELECT CASE WHEN COLUMNS(*) NOT IN (FROM missing_cells) THEN COLUMNS(*) END FROM feed_products
