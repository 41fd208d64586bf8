-- uses: typed_sales
-- Daily sales per store email.
SELECT sale_date, store_email, CAST(count(*) AS BIGINT) AS sales, CAST(sum(sale_quantity) AS BIGINT) AS units_sold,
    CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS revenue, CAST(count(DISTINCT customer_email) AS BIGINT) AS customers
FROM typed_sales WHERE sale_date IS NOT NULL
GROUP BY 1, 2
