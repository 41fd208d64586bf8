-- uses: dim_product, mart_products, mart_customers, mart_time, mart_stores, mart_suppliers, mart_quality
-- Values outside their declared range.
SELECT * FROM (
SELECT 'dim_product' AS table_name, 'rating' AS column_name, CAST(count(*) FILTER (WHERE abs(rating) > 9999.99) AS BIGINT) AS violations FROM dim_product
UNION ALL
SELECT 'mart_products', 'sales_count', CAST(count(*) FILTER (WHERE sales_count < 0) AS BIGINT) FROM mart_products
UNION ALL
SELECT 'mart_products', 'units_sold', CAST(count(*) FILTER (WHERE units_sold < 0) AS BIGINT) FROM mart_products
UNION ALL
SELECT 'mart_customers', 'order_count', CAST(count(*) FILTER (WHERE order_count < 0) AS BIGINT) FROM mart_customers
UNION ALL
SELECT 'mart_customers', 'country_customer_count', CAST(count(*) FILTER (WHERE country_customer_count < 0) AS BIGINT) FROM mart_customers
UNION ALL
SELECT 'mart_time', 'order_count', CAST(count(*) FILTER (WHERE order_count < 0) AS BIGINT) FROM mart_time
UNION ALL
SELECT 'mart_time', 'units_sold', CAST(count(*) FILTER (WHERE units_sold < 0) AS BIGINT) FROM mart_time
UNION ALL
SELECT 'mart_stores', 'order_count', CAST(count(*) FILTER (WHERE order_count < 0) AS BIGINT) FROM mart_stores
UNION ALL
SELECT 'mart_suppliers', 'order_count', CAST(count(*) FILTER (WHERE order_count < 0) AS BIGINT) FROM mart_suppliers
UNION ALL
SELECT 'mart_quality', 'units_sold', CAST(count(*) FILTER (WHERE units_sold < 0) AS BIGINT) FROM mart_quality
) WHERE violations > 0
