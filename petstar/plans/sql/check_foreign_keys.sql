-- uses: dim_customer, dim_seller, dim_product, dim_store, dim_supplier, dim_date, fact_sales
-- Fact keys without a dimension row.
SELECT 'customer_key' AS fk_column, CAST(f.customer_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS fact_rows FROM fact_sales f WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key) GROUP BY f.customer_key
UNION ALL
SELECT 'seller_key' AS fk_column, CAST(f.seller_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS fact_rows FROM fact_sales f WHERE f.seller_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_key = f.seller_key) GROUP BY f.seller_key
UNION ALL
SELECT 'product_key' AS fk_column, CAST(f.product_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS fact_rows FROM fact_sales f WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key) GROUP BY f.product_key
UNION ALL
SELECT 'store_key' AS fk_column, CAST(f.store_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS fact_rows FROM fact_sales f WHERE f.store_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_key = f.store_key) GROUP BY f.store_key
UNION ALL
SELECT 'supplier_key' AS fk_column, CAST(f.supplier_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS fact_rows FROM fact_sales f WHERE f.supplier_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_supplier d WHERE d.supplier_key = f.supplier_key) GROUP BY f.supplier_key
UNION ALL
SELECT 'date_key' AS fk_column, CAST(f.date_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS fact_rows FROM fact_sales f WHERE f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key) GROUP BY f.date_key
