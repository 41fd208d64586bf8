-- Typed sales rows with the landing time of their file: outer spaces trimmed, blank codes NULL, numbers and dates parsed (NULL when malformed).
SELECT
    trim(id, ' ') AS id,
    trim(customer_first_name, ' ') AS customer_first_name,
    trim(customer_last_name, ' ') AS customer_last_name,
    try_cast(nullif(regexp_extract(customer_age, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) AS customer_age,
    trim(customer_email, ' ') AS customer_email,
    trim(customer_country, ' ') AS customer_country,
    nullif(trim(customer_postal_code, ' '), '') AS customer_postal_code,
    trim(customer_pet_type, ' ') AS customer_pet_type,
    trim(customer_pet_name, ' ') AS customer_pet_name,
    trim(customer_pet_breed, ' ') AS customer_pet_breed,
    trim(seller_first_name, ' ') AS seller_first_name,
    trim(seller_last_name, ' ') AS seller_last_name,
    trim(seller_email, ' ') AS seller_email,
    trim(seller_country, ' ') AS seller_country,
    nullif(trim(seller_postal_code, ' '), '') AS seller_postal_code,
    trim(product_name, ' ') AS product_name,
    trim(product_category, ' ') AS product_category,
    try_cast(nullif(regexp_extract(product_price, '^[ \t\n\f\r\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\f\r\x0B]*$', 1), '') AS DECIMAL(18,2)) AS product_price,
    try_cast(nullif(regexp_extract(product_quantity, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) AS product_quantity,
    CASE WHEN regexp_matches(sale_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
    try_cast(nullif(regexp_extract(sale_customer_id, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) AS sale_customer_id,
    try_cast(nullif(regexp_extract(sale_seller_id, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) AS sale_seller_id,
    try_cast(nullif(regexp_extract(sale_product_id, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) AS sale_product_id,
    try_cast(nullif(regexp_extract(sale_quantity, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) AS sale_quantity,
    try_cast(nullif(regexp_extract(sale_total_price, '^[ \t\n\f\r\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\f\r\x0B]*$', 1), '') AS DECIMAL(18,2)) AS sale_total_price,
    trim(store_name, ' ') AS store_name,
    trim(store_location, ' ') AS store_location,
    trim(store_city, ' ') AS store_city,
    nullif(trim(store_state, ' '), '') AS store_state,
    trim(store_country, ' ') AS store_country,
    trim(store_phone, ' ') AS store_phone,
    trim(store_email, ' ') AS store_email,
    trim(pet_category, ' ') AS pet_category,
    try_cast(nullif(regexp_extract(product_weight, '^[ \t\n\f\r\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\f\r\x0B]*$', 1), '') AS DECIMAL(18,3)) AS product_weight,
    trim(product_color, ' ') AS product_color,
    trim(product_size, ' ') AS product_size,
    trim(product_brand, ' ') AS product_brand,
    trim(product_material, ' ') AS product_material,
    trim(product_description, ' ') AS product_description,
    try_cast(nullif(regexp_extract(product_rating, '^[ \t\n\f\r\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\f\r\x0B]*$', 1), '') AS DECIMAL(18,2)) AS product_rating,
    try_cast(nullif(regexp_extract(product_reviews, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) AS product_reviews,
    CASE WHEN regexp_matches(product_release_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_date,
    CASE WHEN regexp_matches(product_expiry_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_date,
    trim(supplier_name, ' ') AS supplier_name,
    trim(supplier_contact, ' ') AS supplier_contact,
    trim(supplier_email, ' ') AS supplier_email,
    trim(supplier_phone, ' ') AS supplier_phone,
    trim(supplier_address, ' ') AS supplier_address,
    trim(supplier_city, ' ') AS supplier_city,
    trim(supplier_country, ' ') AS supplier_country,
    source_file,
    id AS source_row,
    landed_at
FROM pet_sale_rows
