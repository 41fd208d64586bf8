-- uses: typed_sales
-- Monthly mean shown rating per product group and its change from the previous month present.
SELECT
    product_name, product_category, month, lines, rated_lines, average_rating,
    average_rating - lag(average_rating) OVER (PARTITION BY product_name, product_category ORDER BY month) AS rating_change
FROM (
    SELECT
        product_name, product_category, month,
        CAST(lines AS BIGINT) AS lines,
        CAST(rated_lines AS BIGINT) AS rated_lines,
        CAST(CAST(sign(rs) * ((2 * abs(rs) * 10000 + rated_lines) // (2 * rated_lines)) AS DECIMAL(38,0)) * 0.000001 AS DOUBLE) AS average_rating
    FROM (
        SELECT product_name, product_category, CAST(date_trunc('month', sale_date) AS DATE) AS month,
            count(*) AS lines, count(product_rating) AS rated_lines, CAST(sum(product_rating) * 100 AS HUGEINT) AS rs
        FROM typed_sales WHERE sale_date IS NOT NULL
        GROUP BY 1, 2, 3
    )
)
