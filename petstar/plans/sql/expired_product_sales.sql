-- uses: typed_sales
-- Product groups sold after their expiry date.
SELECT
    product_name, product_category,
    CAST(count(*) AS BIGINT) AS lines,
    CAST(sum(sale_quantity) AS BIGINT) AS units,
    min(sale_date) AS first_sale,
    max(sale_date) AS last_sale,
    CAST(max(date_diff('day', product_expiry_date, sale_date)) AS INTEGER) AS max_days_past
FROM typed_sales
WHERE sale_date IS NOT NULL AND product_expiry_date IS NOT NULL AND sale_date > product_expiry_date
GROUP BY 1, 2
