-- uses: mart_suppliers
-- Supplier revenue per supplier country.
SELECT supplier_country, max(country_revenue) AS country_revenue FROM mart_suppliers GROUP BY supplier_country ORDER BY supplier_country
