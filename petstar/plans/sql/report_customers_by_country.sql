-- uses: mart_customers
-- Customer groups per country.
SELECT country, max(country_customer_count) AS customer_count FROM mart_customers GROUP BY country ORDER BY country
