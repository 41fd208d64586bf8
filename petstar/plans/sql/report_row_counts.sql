-- uses: mart_products, mart_customers, mart_time, mart_stores, mart_suppliers, mart_quality
-- Rows of each mart.
SELECT 'mart_products' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM mart_products
UNION ALL SELECT 'mart_customers', count(*) FROM mart_customers
UNION ALL SELECT 'mart_time', count(*) FROM mart_time
UNION ALL SELECT 'mart_stores', count(*) FROM mart_stores
UNION ALL SELECT 'mart_suppliers', count(*) FROM mart_suppliers
UNION ALL SELECT 'mart_quality', count(*) FROM mart_quality
