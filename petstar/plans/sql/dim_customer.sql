-- uses: typed_sales
-- dim_customer: one row per distinct attribute tuple, keyed by the SHA-256 of its values joined by U+001F.
SELECT
    sha256(concat_ws(chr(31),
        coalesce(CAST(first_name AS VARCHAR), '<null>'),
        coalesce(CAST(last_name AS VARCHAR), '<null>'),
        coalesce(CAST(age AS VARCHAR), '<null>'),
        coalesce(CAST(email AS VARCHAR), '<null>'),
        coalesce(CAST(country AS VARCHAR), '<null>'),
        coalesce(CAST(postal_code AS VARCHAR), '<null>'),
        coalesce(CAST(pet_type AS VARCHAR), '<null>'),
        coalesce(CAST(pet_name AS VARCHAR), '<null>'),
        coalesce(CAST(pet_breed AS VARCHAR), '<null>'))) AS customer_key,
    first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed
FROM (
    SELECT DISTINCT
        customer_first_name AS first_name,
        customer_last_name AS last_name,
        customer_age AS age,
        customer_email AS email,
        customer_country AS country,
        customer_postal_code AS postal_code,
        customer_pet_type AS pet_type,
        customer_pet_name AS pet_name,
        customer_pet_breed AS pet_breed
    FROM typed_sales
)
