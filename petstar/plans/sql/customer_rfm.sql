-- uses: typed_sales
-- Recency, frequency and monetary value per customer email.
SELECT
    customer_email,
    CAST(count(*) AS BIGINT) AS frequency,
    CAST(count(DISTINCT sale_date) AS BIGINT) AS active_days,
    CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS monetary,
    min(sale_date) AS first_sale,
    max(sale_date) AS last_sale,
    CAST(date_diff('day', max(sale_date), (SELECT max(sale_date) FROM typed_sales)) AS INTEGER) AS recency_days
FROM typed_sales
WHERE customer_email IS NOT NULL AND customer_email <> ''
GROUP BY customer_email
