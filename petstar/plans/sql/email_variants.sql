-- Emails equal up to case and outer white space but written in several ways.
SELECT norm_email, CAST(count(DISTINCT customer_email) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT country) AS BIGINT) AS countries
FROM (
    SELECT lower(regexp_replace(customer_email, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS norm_email, customer_email, trim(customer_country, ' ') AS country
    FROM pet_sale_rows
)
WHERE norm_email IS NOT NULL AND norm_email <> ''
GROUP BY norm_email
HAVING count(DISTINCT customer_email) >= 2
