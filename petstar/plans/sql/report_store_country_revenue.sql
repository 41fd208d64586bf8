-- uses: mart_stores
-- Store revenue per country.
SELECT country, max(country_revenue) AS country_revenue FROM mart_stores GROUP BY country ORDER BY country
