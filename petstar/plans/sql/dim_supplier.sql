-- uses: typed_sales
-- dim_supplier: one row per distinct attribute tuple, keyed by the SHA-256 of its values joined by U+001F.
SELECT
    sha256(concat_ws(chr(31),
        coalesce(CAST(name AS VARCHAR), '<null>'),
        coalesce(CAST(contact AS VARCHAR), '<null>'),
        coalesce(CAST(email AS VARCHAR), '<null>'),
        coalesce(CAST(phone AS VARCHAR), '<null>'),
        coalesce(CAST(address AS VARCHAR), '<null>'),
        coalesce(CAST(city AS VARCHAR), '<null>'),
        coalesce(CAST(country AS VARCHAR), '<null>'))) AS supplier_key,
    name, contact, email, phone, address, city, country
FROM (
    SELECT DISTINCT
        supplier_name AS name,
        supplier_contact AS contact,
        supplier_email AS email,
        supplier_phone AS phone,
        supplier_address AS address,
        supplier_city AS city,
        supplier_country AS country
    FROM typed_sales
)
