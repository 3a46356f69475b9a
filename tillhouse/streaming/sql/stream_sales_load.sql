-- uses: accepted_sales
SELECT sale_id, date_key, product_id, store_id, units::DOUBLE AS quantity,
       unit_price::DOUBLE AS unit_price, amount::DOUBLE AS total_amount
FROM accepted_sales
