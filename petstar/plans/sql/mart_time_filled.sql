-- uses: typed_sales
-- Every month from the first to the last sale, empty months as zero.
SELECT month, order_count, revenue, previous_revenue, CAST(revenue - previous_revenue AS DECIMAL(18,2)) AS revenue_change
FROM (
    SELECT m.month,
        CAST(coalesce(a.n, 0) AS BIGINT) AS order_count,
        CAST(coalesce(a.rev, 0) AS DECIMAL(18,2)) AS revenue,
        CAST(lag(coalesce(a.rev, 0)) OVER (ORDER BY m.month) AS DECIMAL(18,2)) AS previous_revenue
    FROM (
        SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
        FROM (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month FROM typed_sales WHERE sale_date IS NOT NULL)
    ) m
    LEFT JOIN (
        SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS n, sum(sale_total_price) AS rev
        FROM typed_sales WHERE sale_date IS NOT NULL GROUP BY 1
    ) a ON a.month = m.month
)
