-- uses: dim_customer, dim_seller, dim_product, dim_store, dim_supplier, dim_date, fact_sales
-- Key values stored more than once.
SELECT 'dim_customer' AS table_name, 'customer_key' AS key_column, CAST(customer_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_customer GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_seller' AS table_name, 'seller_key' AS key_column, CAST(seller_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_seller GROUP BY seller_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_product' AS table_name, 'product_key' AS key_column, CAST(product_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_product GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_store' AS table_name, 'store_key' AS key_column, CAST(store_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_store GROUP BY store_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_supplier' AS table_name, 'supplier_key' AS key_column, CAST(supplier_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_supplier GROUP BY supplier_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS key_column, CAST(date_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_date GROUP BY date_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, 'full_date' AS key_column, CAST(full_date AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_date GROUP BY full_date HAVING count(*) > 1
UNION ALL
SELECT 'fact_sales' AS table_name, 'sale_key' AS key_column, CAST(sale_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM fact_sales GROUP BY sale_key HAVING count(*) > 1
