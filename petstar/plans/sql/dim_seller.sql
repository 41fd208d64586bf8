-- uses: typed_sales
-- dim_seller: one row per distinct attribute tuple, keyed by the SHA-256 of its values joined by U+001F.
SELECT
    sha256(concat_ws(chr(31),
        coalesce(CAST(first_name AS VARCHAR), '<null>'),
        coalesce(CAST(last_name AS VARCHAR), '<null>'),
        coalesce(CAST(email AS VARCHAR), '<null>'),
        coalesce(CAST(country AS VARCHAR), '<null>'),
        coalesce(CAST(postal_code AS VARCHAR), '<null>'))) AS seller_key,
    first_name, last_name, email, country, postal_code
FROM (
    SELECT DISTINCT
        seller_first_name AS first_name,
        seller_last_name AS last_name,
        seller_email AS email,
        seller_country AS country,
        seller_postal_code AS postal_code
    FROM typed_sales
)
