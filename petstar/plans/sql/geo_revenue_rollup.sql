-- uses: typed_sales
-- Store revenue rolled up store, city, country and total.
SELECT
    CASE grouping(country, city, store_name) WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'total' END AS level,
    country, city, store_name,
    CAST(count(*) AS BIGINT) AS sales,
    CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS revenue
FROM (
    SELECT coalesce(store_country, 'unknown') AS country, coalesce(store_city, 'unknown') AS city, coalesce(store_name, 'unknown') AS store_name, sale_total_price
    FROM typed_sales
)
GROUP BY ROLLUP (country, city, store_name)
