-- Per raw field: NULL, blank, padded, unparseable and distinct counts.
SELECT 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(id, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(id, ' ') <> id) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'customer_first_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_first_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(customer_first_name, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(customer_first_name, ' ') <> customer_first_name) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT customer_first_name) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'customer_last_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_last_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(customer_last_name, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(customer_last_name, ' ') <> customer_last_name) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT customer_last_name) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'customer_age' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_age IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(customer_age, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(customer_age, ' ') <> customer_age) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE customer_age IS NOT NULL AND trim(customer_age, ' ') <> '' AND try_cast(nullif(regexp_extract(customer_age, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT customer_age) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'customer_email' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(customer_email, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(customer_email, ' ') <> customer_email) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT customer_email) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'customer_country' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_country IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(customer_country, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(customer_country, ' ') <> customer_country) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT customer_country) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'customer_postal_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_postal_code IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(customer_postal_code, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(customer_postal_code, ' ') <> customer_postal_code) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT customer_postal_code) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'customer_pet_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_pet_type IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(customer_pet_type, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(customer_pet_type, ' ') <> customer_pet_type) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT customer_pet_type) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'customer_pet_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_pet_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(customer_pet_name, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(customer_pet_name, ' ') <> customer_pet_name) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT customer_pet_name) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'customer_pet_breed' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_pet_breed IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(customer_pet_breed, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(customer_pet_breed, ' ') <> customer_pet_breed) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT customer_pet_breed) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'seller_first_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE seller_first_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(seller_first_name, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(seller_first_name, ' ') <> seller_first_name) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT seller_first_name) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'seller_last_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE seller_last_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(seller_last_name, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(seller_last_name, ' ') <> seller_last_name) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT seller_last_name) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'seller_email' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE seller_email IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(seller_email, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(seller_email, ' ') <> seller_email) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT seller_email) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'seller_country' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE seller_country IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(seller_country, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(seller_country, ' ') <> seller_country) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT seller_country) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'seller_postal_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE seller_postal_code IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(seller_postal_code, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(seller_postal_code, ' ') <> seller_postal_code) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT seller_postal_code) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_name, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_name, ' ') <> product_name) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_name) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_category' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_category, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_category, ' ') <> product_category) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_category) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_price' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_price, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_price, ' ') <> product_price) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE product_price IS NOT NULL AND trim(product_price, ' ') <> '' AND try_cast(nullif(regexp_extract(product_price, '^[ \t\n\f\r\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\f\r\x0B]*$', 1), '') AS DECIMAL(18,2)) IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_price) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_quantity' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_quantity IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_quantity, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_quantity, ' ') <> product_quantity) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE product_quantity IS NOT NULL AND trim(product_quantity, ' ') <> '' AND try_cast(nullif(regexp_extract(product_quantity, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_quantity) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'sale_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(sale_date, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(sale_date, ' ') <> sale_date) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE sale_date IS NOT NULL AND trim(sale_date, ' ') <> '' AND CASE WHEN regexp_matches(sale_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT sale_date) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'sale_customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sale_customer_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(sale_customer_id, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(sale_customer_id, ' ') <> sale_customer_id) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE sale_customer_id IS NOT NULL AND trim(sale_customer_id, ' ') <> '' AND try_cast(nullif(regexp_extract(sale_customer_id, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT sale_customer_id) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'sale_seller_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sale_seller_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(sale_seller_id, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(sale_seller_id, ' ') <> sale_seller_id) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE sale_seller_id IS NOT NULL AND trim(sale_seller_id, ' ') <> '' AND try_cast(nullif(regexp_extract(sale_seller_id, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT sale_seller_id) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'sale_product_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sale_product_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(sale_product_id, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(sale_product_id, ' ') <> sale_product_id) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE sale_product_id IS NOT NULL AND trim(sale_product_id, ' ') <> '' AND try_cast(nullif(regexp_extract(sale_product_id, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT sale_product_id) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'sale_quantity' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sale_quantity IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(sale_quantity, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(sale_quantity, ' ') <> sale_quantity) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE sale_quantity IS NOT NULL AND trim(sale_quantity, ' ') <> '' AND try_cast(nullif(regexp_extract(sale_quantity, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT sale_quantity) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'sale_total_price' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sale_total_price IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(sale_total_price, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(sale_total_price, ' ') <> sale_total_price) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE sale_total_price IS NOT NULL AND trim(sale_total_price, ' ') <> '' AND try_cast(nullif(regexp_extract(sale_total_price, '^[ \t\n\f\r\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\f\r\x0B]*$', 1), '') AS DECIMAL(18,2)) IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT sale_total_price) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'store_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(store_name, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(store_name, ' ') <> store_name) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT store_name) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'store_location' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_location IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(store_location, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(store_location, ' ') <> store_location) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT store_location) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'store_city' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_city IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(store_city, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(store_city, ' ') <> store_city) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT store_city) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'store_state' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_state IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(store_state, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(store_state, ' ') <> store_state) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT store_state) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'store_country' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_country IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(store_country, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(store_country, ' ') <> store_country) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT store_country) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'store_phone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_phone IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(store_phone, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(store_phone, ' ') <> store_phone) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT store_phone) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'store_email' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_email IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(store_email, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(store_email, ' ') <> store_email) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT store_email) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'pet_category' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE pet_category IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(pet_category, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(pet_category, ' ') <> pet_category) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT pet_category) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_weight' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_weight IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_weight, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_weight, ' ') <> product_weight) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE product_weight IS NOT NULL AND trim(product_weight, ' ') <> '' AND try_cast(nullif(regexp_extract(product_weight, '^[ \t\n\f\r\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\f\r\x0B]*$', 1), '') AS DECIMAL(18,3)) IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_weight) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_color' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_color IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_color, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_color, ' ') <> product_color) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_color) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_size' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_size IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_size, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_size, ' ') <> product_size) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_size) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_brand' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_brand IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_brand, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_brand, ' ') <> product_brand) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_brand) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_material' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_material IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_material, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_material, ' ') <> product_material) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_material) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_description' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_description IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_description, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_description, ' ') <> product_description) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_description) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_rating' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_rating IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_rating, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_rating, ' ') <> product_rating) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE product_rating IS NOT NULL AND trim(product_rating, ' ') <> '' AND try_cast(nullif(regexp_extract(product_rating, '^[ \t\n\f\r\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\f\r\x0B]*$', 1), '') AS DECIMAL(18,2)) IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_rating) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_reviews' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_reviews IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_reviews, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_reviews, ' ') <> product_reviews) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE product_reviews IS NOT NULL AND trim(product_reviews, ' ') <> '' AND try_cast(nullif(regexp_extract(product_reviews, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_reviews) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_release_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_release_date IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_release_date, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_release_date, ' ') <> product_release_date) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE product_release_date IS NOT NULL AND trim(product_release_date, ' ') <> '' AND CASE WHEN regexp_matches(product_release_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_release_date) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'product_expiry_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_expiry_date IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(product_expiry_date, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(product_expiry_date, ' ') <> product_expiry_date) AS BIGINT) AS padded_rows, CAST(count(*) FILTER (WHERE product_expiry_date IS NOT NULL AND trim(product_expiry_date, ' ') <> '' AND CASE WHEN regexp_matches(product_expiry_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END IS NULL) AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT product_expiry_date) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'supplier_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(supplier_name, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(supplier_name, ' ') <> supplier_name) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT supplier_name) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'supplier_contact' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_contact IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(supplier_contact, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(supplier_contact, ' ') <> supplier_contact) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT supplier_contact) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'supplier_email' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_email IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(supplier_email, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(supplier_email, ' ') <> supplier_email) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT supplier_email) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'supplier_phone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_phone IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(supplier_phone, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(supplier_phone, ' ') <> supplier_phone) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT supplier_phone) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'supplier_address' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_address IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(supplier_address, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(supplier_address, ' ') <> supplier_address) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT supplier_address) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'supplier_city' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_city IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(supplier_city, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(supplier_city, ' ') <> supplier_city) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT supplier_city) AS BIGINT) AS distinct_values FROM pet_sale_rows
UNION ALL
SELECT 'supplier_country' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_country IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE trim(supplier_country, ' ') = '') AS BIGINT) AS blank_rows, CAST(count(*) FILTER (WHERE trim(supplier_country, ' ') <> supplier_country) AS BIGINT) AS padded_rows, CAST(0 AS BIGINT) AS unparseable_rows, CAST(count(DISTINCT supplier_country) AS BIGINT) AS distinct_values FROM pet_sale_rows
