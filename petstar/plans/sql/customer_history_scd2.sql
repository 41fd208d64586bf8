-- uses: _typed_landed
-- Type-2 history: a version per change of a customer's state between files.
SELECT customer_email, st.first_name, st.last_name, st.age, st.country, st.postal_code, st.pet_type, st.pet_name, st.pet_breed,
    landed_at AS valid_from,
    lead(landed_at) OVER (PARTITION BY customer_email ORDER BY landed_at, source_file) AS valid_to,
    lead(landed_at) OVER (PARTITION BY customer_email ORDER BY landed_at, source_file) IS NULL AS is_current
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY customer_email ORDER BY landed_at, source_file) AS k,
        lag(st) OVER (PARTITION BY customer_email ORDER BY landed_at, source_file) AS prev
    FROM (
        SELECT customer_email, source_file, landed_at,
            {'first_name': customer_first_name, 'last_name': customer_last_name, 'age': customer_age, 'country': customer_country,
             'postal_code': customer_postal_code, 'pet_type': customer_pet_type, 'pet_name': customer_pet_name, 'pet_breed': customer_pet_breed} AS st,
            row_number() OVER (PARTITION BY customer_email, source_file ORDER BY landed_at DESC, sale_date DESC NULLS LAST,
                try_cast(nullif(regexp_extract(id, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) DESC NULLS LAST,
                customer_first_name ASC NULLS FIRST, customer_last_name ASC NULLS FIRST, customer_age ASC NULLS FIRST, customer_country ASC NULLS FIRST,
                customer_postal_code ASC NULLS FIRST, customer_pet_type ASC NULLS FIRST, customer_pet_name ASC NULLS FIRST, customer_pet_breed ASC NULLS FIRST) AS pick
        FROM typed_landed
        WHERE customer_email IS NOT NULL AND customer_email <> ''
    )
    WHERE pick = 1
)
WHERE k = 1 OR st IS DISTINCT FROM prev
