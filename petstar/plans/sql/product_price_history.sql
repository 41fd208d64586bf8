-- uses: typed_sales
-- Each observed unit price of a source product id.
SELECT *, CAST(row_number() OVER (PARTITION BY sale_product_id ORDER BY product_price) AS INTEGER) AS price_rank
FROM (
    SELECT sale_product_id, product_price, min(sale_date) AS first_seen, max(sale_date) AS last_seen, CAST(count(*) AS BIGINT) AS sales
    FROM typed_sales WHERE sale_product_id IS NOT NULL AND product_price IS NOT NULL
    GROUP BY 1, 2
)
