-- uses: mart_products
-- Revenue per category, the repeated total taken once.
SELECT product_category, max(category_revenue) AS category_revenue FROM mart_products GROUP BY product_category ORDER BY product_category NULLS FIRST
