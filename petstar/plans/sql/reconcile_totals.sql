-- uses: fact_sales, mart_products, mart_customers, mart_time, mart_stores, mart_suppliers, mart_quality
-- Rows, units and revenue per layer.
SELECT 'raw' AS layer, CAST(count(*) AS BIGINT) AS rows, CAST(sum(sale_quantity) AS BIGINT) AS units, CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS revenue FROM typed_sales
UNION ALL SELECT 'fact', count(*), sum(quantity), sum(total_price) FROM fact_sales
UNION ALL SELECT 'mart_products', sum(sales_count), sum(units_sold), sum(revenue) FROM mart_products
UNION ALL SELECT 'mart_customers', sum(order_count), NULL, sum(total_spent) FROM mart_customers
UNION ALL SELECT 'mart_stores', sum(order_count), NULL, sum(revenue) FROM mart_stores
UNION ALL SELECT 'mart_suppliers', sum(order_count), NULL, sum(revenue) FROM mart_suppliers
UNION ALL SELECT 'mart_quality', NULL, sum(units_sold), NULL FROM mart_quality
UNION ALL SELECT 'mart_time_month', sum(order_count), sum(units_sold), sum(revenue) FROM mart_time WHERE period_type = 'month'
UNION ALL SELECT 'mart_time_year', sum(order_count), sum(units_sold), sum(revenue) FROM mart_time WHERE period_type = 'year'
