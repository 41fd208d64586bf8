-- uses: _typed_landed
-- Latest profile per customer email and its number of distinct attribute tuples.
SELECT p.customer_email, first_name, last_name, age, country, postal_code, pet_type, pet_name, pet_breed, updated_at, v.versions
FROM (
    SELECT customer_email,
        customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age, customer_country AS country,
        customer_postal_code AS postal_code, customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS pet_breed,
        landed_at AS updated_at,
        row_number() OVER (PARTITION BY customer_email ORDER BY landed_at DESC, sale_date DESC NULLS LAST, source_file DESC,
            try_cast(nullif(regexp_extract(id, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) DESC NULLS LAST,
            customer_first_name ASC NULLS FIRST, customer_last_name ASC NULLS FIRST, customer_age ASC NULLS FIRST, customer_country ASC NULLS FIRST,
            customer_postal_code ASC NULLS FIRST, customer_pet_type ASC NULLS FIRST, customer_pet_name ASC NULLS FIRST, customer_pet_breed ASC NULLS FIRST) AS pick
    FROM typed_landed
    WHERE customer_email IS NOT NULL AND customer_email <> ''
) p
JOIN (
    SELECT customer_email, CAST(count(*) AS BIGINT) AS versions
    FROM (
        SELECT DISTINCT customer_email, customer_first_name, customer_last_name, customer_age, customer_country,
            customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed
        FROM typed_landed WHERE customer_email IS NOT NULL AND customer_email <> ''
    )
    GROUP BY customer_email
) v ON v.customer_email = p.customer_email
WHERE pick = 1
