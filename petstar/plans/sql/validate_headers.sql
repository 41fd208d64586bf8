-- Per delivered file: required fields missing from the header, extra fields, and whether it may load.
SELECT
    file_name,
    CASE WHEN len(missing) > 0 THEN array_to_string(list_sort(missing), ', ') END AS missing_fields,
    CASE WHEN len(extra) > 0 THEN array_to_string(list_sort(extra), ', ') END AS extra_fields,
    len(missing) = 0 AS accepted
FROM (
    SELECT
        file_name,
        list_filter(required, lambda r: NOT list_contains(names, r)) AS missing,
        list_distinct(list_filter(names, lambda n: NOT list_contains(required, n))) AS extra
    FROM (
        SELECT
            file_name,
            ['id', 'customer_first_name', 'customer_last_name', 'customer_age', 'customer_email', 'customer_country', 'customer_postal_code', 'customer_pet_type', 'customer_pet_name', 'customer_pet_breed', 'seller_first_name', 'seller_last_name', 'seller_email', 'seller_country', 'seller_postal_code', 'product_name', 'product_category', 'product_price', 'product_quantity', 'sale_date', 'sale_customer_id', 'sale_seller_id', 'sale_product_id', 'sale_quantity', 'sale_total_price', 'store_name', 'store_location', 'store_city', 'store_state', 'store_country', 'store_phone', 'store_email', 'pet_category', 'product_weight', 'product_color', 'product_size', 'product_brand', 'product_material', 'product_description', 'product_rating', 'product_reviews', 'product_release_date', 'product_expiry_date', 'supplier_name', 'supplier_contact', 'supplier_email', 'supplier_phone', 'supplier_address', 'supplier_city', 'supplier_country'] AS required,
            list_transform(
                regexp_extract_all(regexp_replace(regexp_replace(split_part(body, chr(10), 1), '\r$', ''), '^\x{FEFF}', ''), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END
            ) AS names
        FROM extract_files
    )
)
