-- uses: mart_stores
-- Store revenue per (city, country).
SELECT city, country, max(city_revenue) AS city_revenue FROM mart_stores GROUP BY city, country ORDER BY country, city
