-- uses: typed_sales
-- Monthly revenue per category with the change from its previous observed month.
SELECT
    product_category, month,
    CAST(CAST(rev AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue,
    CAST(CAST(prev AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS previous_revenue,
    CASE WHEN prev <> 0 THEN CAST(CAST(sign(rev - prev) * sign(prev) * ((2 * abs(rev - prev) * 100000000 + abs(prev)) // (2 * abs(prev))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) END AS revenue_change_pct
FROM (
    SELECT *, lag(rev) OVER (PARTITION BY product_category ORDER BY month) AS prev
    FROM (
        SELECT product_category, CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(sum(sale_total_price) * 100 AS HUGEINT) AS rev
        FROM typed_sales WHERE sale_date IS NOT NULL
        GROUP BY 1, 2
    )
)
