-- uses: typed_sales
-- The three product names with most units inside each category.
SELECT product_category, product_name, units_sold, category_rank
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_category ORDER BY units_sold DESC, product_name ASC NULLS FIRST) AS INTEGER) AS category_rank
    FROM (
        SELECT product_category, product_name, CAST(sum(coalesce(sale_quantity, 0)) AS BIGINT) AS units_sold
        FROM typed_sales GROUP BY 1, 2
    )
)
WHERE category_rank <= 3
