-- uses: typed_sales
-- Revenue per supplier country and category with the category's share of the country.
SELECT supplier_country, product_category, sales, revenue,
    CASE WHEN sum(revenue) OVER (PARTITION BY supplier_country) <> 0
        THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY supplier_country) AS DOUBLE) END AS revenue_share
FROM (
    SELECT coalesce(supplier_country, 'unknown') AS supplier_country, product_category, CAST(count(*) AS BIGINT) AS sales,
        CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS revenue
    FROM typed_sales GROUP BY 1, 2
)
