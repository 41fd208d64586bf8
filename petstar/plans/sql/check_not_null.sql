-- uses: dim_customer, dim_seller, dim_product, dim_store, dim_supplier, dim_date, fact_sales, mart_products, mart_customers, mart_time, mart_stores, mart_suppliers, mart_quality
-- NULLs in columns declared non-null.
SELECT * FROM (
SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) AS null_rows FROM dim_customer
UNION ALL
SELECT 'dim_seller' AS table_name, 'seller_key' AS column_name, CAST(count(*) FILTER (WHERE seller_key IS NULL) AS BIGINT) AS null_rows FROM dim_seller
UNION ALL
SELECT 'dim_product' AS table_name, 'product_key' AS column_name, CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT) AS null_rows FROM dim_product
UNION ALL
SELECT 'dim_store' AS table_name, 'store_key' AS column_name, CAST(count(*) FILTER (WHERE store_key IS NULL) AS BIGINT) AS null_rows FROM dim_store
UNION ALL
SELECT 'dim_supplier' AS table_name, 'supplier_key' AS column_name, CAST(count(*) FILTER (WHERE supplier_key IS NULL) AS BIGINT) AS null_rows FROM dim_supplier
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS null_rows FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'full_date' AS column_name, CAST(count(*) FILTER (WHERE full_date IS NULL) AS BIGINT) AS null_rows FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'year' AS column_name, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_rows FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'month' AS column_name, CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS null_rows FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'day' AS column_name, CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) AS null_rows FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'quarter' AS column_name, CAST(count(*) FILTER (WHERE quarter IS NULL) AS BIGINT) AS null_rows FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'iso_week' AS column_name, CAST(count(*) FILTER (WHERE iso_week IS NULL) AS BIGINT) AS null_rows FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'iso_day_of_week' AS column_name, CAST(count(*) FILTER (WHERE iso_day_of_week IS NULL) AS BIGINT) AS null_rows FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'is_weekend' AS column_name, CAST(count(*) FILTER (WHERE is_weekend IS NULL) AS BIGINT) AS null_rows FROM dim_date
UNION ALL
SELECT 'fact_sales' AS table_name, 'sale_key' AS column_name, CAST(count(*) FILTER (WHERE sale_key IS NULL) AS BIGINT) AS null_rows FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'source_file' AS column_name, CAST(count(*) FILTER (WHERE source_file IS NULL) AS BIGINT) AS null_rows FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'source_row' AS column_name, CAST(count(*) FILTER (WHERE source_row IS NULL) AS BIGINT) AS null_rows FROM fact_sales
UNION ALL
SELECT 'mart_products' AS table_name, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_rows FROM mart_products
UNION ALL
SELECT 'mart_products' AS table_name, 'product_category' AS column_name, CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) AS null_rows FROM mart_products
UNION ALL
SELECT 'mart_products' AS table_name, 'sales_count' AS column_name, CAST(count(*) FILTER (WHERE sales_count IS NULL) AS BIGINT) AS null_rows FROM mart_products
UNION ALL
SELECT 'mart_products' AS table_name, 'units_sold' AS column_name, CAST(count(*) FILTER (WHERE units_sold IS NULL) AS BIGINT) AS null_rows FROM mart_products
UNION ALL
SELECT 'mart_products' AS table_name, 'revenue' AS column_name, CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT) AS null_rows FROM mart_products
UNION ALL
SELECT 'mart_products' AS table_name, 'sales_rank' AS column_name, CAST(count(*) FILTER (WHERE sales_rank IS NULL) AS BIGINT) AS null_rows FROM mart_products
UNION ALL
SELECT 'mart_products' AS table_name, 'category_revenue' AS column_name, CAST(count(*) FILTER (WHERE category_revenue IS NULL) AS BIGINT) AS null_rows FROM mart_products
UNION ALL
SELECT 'mart_customers' AS table_name, 'customer_email' AS column_name, CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS null_rows FROM mart_customers
UNION ALL
SELECT 'mart_customers' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_rows FROM mart_customers
UNION ALL
SELECT 'mart_customers' AS table_name, 'order_count' AS column_name, CAST(count(*) FILTER (WHERE order_count IS NULL) AS BIGINT) AS null_rows FROM mart_customers
UNION ALL
SELECT 'mart_customers' AS table_name, 'total_spent' AS column_name, CAST(count(*) FILTER (WHERE total_spent IS NULL) AS BIGINT) AS null_rows FROM mart_customers
UNION ALL
SELECT 'mart_customers' AS table_name, 'average_ticket' AS column_name, CAST(count(*) FILTER (WHERE average_ticket IS NULL) AS BIGINT) AS null_rows FROM mart_customers
UNION ALL
SELECT 'mart_customers' AS table_name, 'spend_rank' AS column_name, CAST(count(*) FILTER (WHERE spend_rank IS NULL) AS BIGINT) AS null_rows FROM mart_customers
UNION ALL
SELECT 'mart_customers' AS table_name, 'country_customer_count' AS column_name, CAST(count(*) FILTER (WHERE country_customer_count IS NULL) AS BIGINT) AS null_rows FROM mart_customers
UNION ALL
SELECT 'mart_time' AS table_name, 'period_type' AS column_name, CAST(count(*) FILTER (WHERE period_type IS NULL) AS BIGINT) AS null_rows FROM mart_time
UNION ALL
SELECT 'mart_time' AS table_name, 'period_start' AS column_name, CAST(count(*) FILTER (WHERE period_start IS NULL) AS BIGINT) AS null_rows FROM mart_time
UNION ALL
SELECT 'mart_time' AS table_name, 'order_count' AS column_name, CAST(count(*) FILTER (WHERE order_count IS NULL) AS BIGINT) AS null_rows FROM mart_time
UNION ALL
SELECT 'mart_time' AS table_name, 'units_sold' AS column_name, CAST(count(*) FILTER (WHERE units_sold IS NULL) AS BIGINT) AS null_rows FROM mart_time
UNION ALL
SELECT 'mart_time' AS table_name, 'revenue' AS column_name, CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT) AS null_rows FROM mart_time
UNION ALL
SELECT 'mart_time' AS table_name, 'average_ticket' AS column_name, CAST(count(*) FILTER (WHERE average_ticket IS NULL) AS BIGINT) AS null_rows FROM mart_time
UNION ALL
SELECT 'mart_stores' AS table_name, 'store_name' AS column_name, CAST(count(*) FILTER (WHERE store_name IS NULL) AS BIGINT) AS null_rows FROM mart_stores
UNION ALL
SELECT 'mart_stores' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_rows FROM mart_stores
UNION ALL
SELECT 'mart_stores' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_rows FROM mart_stores
UNION ALL
SELECT 'mart_stores' AS table_name, 'order_count' AS column_name, CAST(count(*) FILTER (WHERE order_count IS NULL) AS BIGINT) AS null_rows FROM mart_stores
UNION ALL
SELECT 'mart_stores' AS table_name, 'revenue' AS column_name, CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT) AS null_rows FROM mart_stores
UNION ALL
SELECT 'mart_stores' AS table_name, 'average_ticket' AS column_name, CAST(count(*) FILTER (WHERE average_ticket IS NULL) AS BIGINT) AS null_rows FROM mart_stores
UNION ALL
SELECT 'mart_stores' AS table_name, 'revenue_rank' AS column_name, CAST(count(*) FILTER (WHERE revenue_rank IS NULL) AS BIGINT) AS null_rows FROM mart_stores
UNION ALL
SELECT 'mart_stores' AS table_name, 'city_revenue' AS column_name, CAST(count(*) FILTER (WHERE city_revenue IS NULL) AS BIGINT) AS null_rows FROM mart_stores
UNION ALL
SELECT 'mart_stores' AS table_name, 'country_revenue' AS column_name, CAST(count(*) FILTER (WHERE country_revenue IS NULL) AS BIGINT) AS null_rows FROM mart_stores
UNION ALL
SELECT 'mart_suppliers' AS table_name, 'supplier_name' AS column_name, CAST(count(*) FILTER (WHERE supplier_name IS NULL) AS BIGINT) AS null_rows FROM mart_suppliers
UNION ALL
SELECT 'mart_suppliers' AS table_name, 'supplier_country' AS column_name, CAST(count(*) FILTER (WHERE supplier_country IS NULL) AS BIGINT) AS null_rows FROM mart_suppliers
UNION ALL
SELECT 'mart_suppliers' AS table_name, 'order_count' AS column_name, CAST(count(*) FILTER (WHERE order_count IS NULL) AS BIGINT) AS null_rows FROM mart_suppliers
UNION ALL
SELECT 'mart_suppliers' AS table_name, 'revenue' AS column_name, CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT) AS null_rows FROM mart_suppliers
UNION ALL
SELECT 'mart_suppliers' AS table_name, 'average_product_price' AS column_name, CAST(count(*) FILTER (WHERE average_product_price IS NULL) AS BIGINT) AS null_rows FROM mart_suppliers
UNION ALL
SELECT 'mart_suppliers' AS table_name, 'revenue_rank' AS column_name, CAST(count(*) FILTER (WHERE revenue_rank IS NULL) AS BIGINT) AS null_rows FROM mart_suppliers
UNION ALL
SELECT 'mart_suppliers' AS table_name, 'country_revenue' AS column_name, CAST(count(*) FILTER (WHERE country_revenue IS NULL) AS BIGINT) AS null_rows FROM mart_suppliers
UNION ALL
SELECT 'mart_quality' AS table_name, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_rows FROM mart_quality
UNION ALL
SELECT 'mart_quality' AS table_name, 'product_category' AS column_name, CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) AS null_rows FROM mart_quality
UNION ALL
SELECT 'mart_quality' AS table_name, 'units_sold' AS column_name, CAST(count(*) FILTER (WHERE units_sold IS NULL) AS BIGINT) AS null_rows FROM mart_quality
UNION ALL
SELECT 'mart_quality' AS table_name, 'best_rating_rank' AS column_name, CAST(count(*) FILTER (WHERE best_rating_rank IS NULL) AS BIGINT) AS null_rows FROM mart_quality
UNION ALL
SELECT 'mart_quality' AS table_name, 'worst_rating_rank' AS column_name, CAST(count(*) FILTER (WHERE worst_rating_rank IS NULL) AS BIGINT) AS null_rows FROM mart_quality
UNION ALL
SELECT 'mart_quality' AS table_name, 'review_count_rank' AS column_name, CAST(count(*) FILTER (WHERE review_count_rank IS NULL) AS BIGINT) AS null_rows FROM mart_quality
) WHERE null_rows > 0
