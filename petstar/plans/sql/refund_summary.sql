-- uses: typed_sales
-- Monthly returns and free lines per store country.
SELECT
    store_country,
    CAST(date_trunc('month', sale_date) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS lines,
    CAST(count(*) FILTER (WHERE sale_total_price < 0) AS BIGINT) AS refund_lines,
    CAST(-coalesce(sum(sale_total_price) FILTER (WHERE sale_total_price < 0), 0) AS DECIMAL(18,2)) AS refunded,
    CAST(count(*) FILTER (WHERE sale_total_price = 0) AS BIGINT) AS zero_lines,
    CAST(count(*) FILTER (WHERE sale_total_price < 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS refund_share
FROM typed_sales
WHERE sale_date IS NOT NULL AND sale_total_price IS NOT NULL
GROUP BY 1, 2
