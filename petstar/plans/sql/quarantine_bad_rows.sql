-- Rows with unparseable numbers or dates, or no record id, with their sorted reason codes.
SELECT source_file, source_row, array_to_string(list_sort(reasons), ',') AS reasons FROM (
    SELECT source_file, id AS source_row, list_filter([
        CASE WHEN customer_age IS NOT NULL AND trim(customer_age, ' ') <> '' AND try_cast(nullif(regexp_extract(customer_age, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL THEN 'bad_customer_age' END,
        CASE WHEN product_price IS NOT NULL AND trim(product_price, ' ') <> '' AND try_cast(nullif(regexp_extract(product_price, '^[ \t\n\f\r\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\f\r\x0B]*$', 1), '') AS DECIMAL(18,2)) IS NULL THEN 'bad_product_price' END,
        CASE WHEN product_quantity IS NOT NULL AND trim(product_quantity, ' ') <> '' AND try_cast(nullif(regexp_extract(product_quantity, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL THEN 'bad_product_quantity' END,
        CASE WHEN sale_date IS NOT NULL AND trim(sale_date, ' ') <> '' AND CASE WHEN regexp_matches(sale_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END IS NULL THEN 'bad_sale_date' END,
        CASE WHEN sale_customer_id IS NOT NULL AND trim(sale_customer_id, ' ') <> '' AND try_cast(nullif(regexp_extract(sale_customer_id, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL THEN 'bad_sale_customer_id' END,
        CASE WHEN sale_seller_id IS NOT NULL AND trim(sale_seller_id, ' ') <> '' AND try_cast(nullif(regexp_extract(sale_seller_id, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL THEN 'bad_sale_seller_id' END,
        CASE WHEN sale_product_id IS NOT NULL AND trim(sale_product_id, ' ') <> '' AND try_cast(nullif(regexp_extract(sale_product_id, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL THEN 'bad_sale_product_id' END,
        CASE WHEN sale_quantity IS NOT NULL AND trim(sale_quantity, ' ') <> '' AND try_cast(nullif(regexp_extract(sale_quantity, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL THEN 'bad_sale_quantity' END,
        CASE WHEN sale_total_price IS NOT NULL AND trim(sale_total_price, ' ') <> '' AND try_cast(nullif(regexp_extract(sale_total_price, '^[ \t\n\f\r\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\f\r\x0B]*$', 1), '') AS DECIMAL(18,2)) IS NULL THEN 'bad_sale_total_price' END,
        CASE WHEN product_weight IS NOT NULL AND trim(product_weight, ' ') <> '' AND try_cast(nullif(regexp_extract(product_weight, '^[ \t\n\f\r\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\f\r\x0B]*$', 1), '') AS DECIMAL(18,3)) IS NULL THEN 'bad_product_weight' END,
        CASE WHEN product_rating IS NOT NULL AND trim(product_rating, ' ') <> '' AND try_cast(nullif(regexp_extract(product_rating, '^[ \t\n\f\r\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\f\r\x0B]*$', 1), '') AS DECIMAL(18,2)) IS NULL THEN 'bad_product_rating' END,
        CASE WHEN product_reviews IS NOT NULL AND trim(product_reviews, ' ') <> '' AND try_cast(nullif(regexp_extract(product_reviews, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL THEN 'bad_product_reviews' END,
        CASE WHEN product_release_date IS NOT NULL AND trim(product_release_date, ' ') <> '' AND CASE WHEN regexp_matches(product_release_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END IS NULL THEN 'bad_product_release_date' END,
        CASE WHEN product_expiry_date IS NOT NULL AND trim(product_expiry_date, ' ') <> '' AND CASE WHEN regexp_matches(product_expiry_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END IS NULL THEN 'bad_product_expiry_date' END,
        CASE WHEN id IS NULL OR trim(id, ' ') = '' THEN 'missing_id' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM pet_sale_rows
) WHERE len(reasons) > 0
