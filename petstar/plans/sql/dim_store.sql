-- uses: typed_sales
-- dim_store: one row per distinct attribute tuple, keyed by the SHA-256 of its values joined by U+001F.
SELECT
    sha256(concat_ws(chr(31),
        coalesce(CAST(name AS VARCHAR), '<null>'),
        coalesce(CAST(location AS VARCHAR), '<null>'),
        coalesce(CAST(city AS VARCHAR), '<null>'),
        coalesce(CAST(state AS VARCHAR), '<null>'),
        coalesce(CAST(country AS VARCHAR), '<null>'),
        coalesce(CAST(phone AS VARCHAR), '<null>'),
        coalesce(CAST(email AS VARCHAR), '<null>'))) AS store_key,
    name, location, city, state, country, phone, email
FROM (
    SELECT DISTINCT
        store_name AS name,
        store_location AS location,
        store_city AS city,
        store_state AS state,
        store_country AS country,
        store_phone AS phone,
        store_email AS email
    FROM typed_sales
)
