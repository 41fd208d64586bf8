-- uses: typed_sales
-- Seller mart with a revenue rank.
SELECT
    seller_email, order_count, units_sold, revenue, stores,
    CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_email ASC) AS BIGINT) AS revenue_rank
FROM (
    SELECT
        coalesce(seller_email, 'unknown') AS seller_email,
        CAST(count(*) AS BIGINT) AS order_count,
        CAST(sum(sale_quantity) AS BIGINT) AS units_sold,
        CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS revenue,
        CAST(count(DISTINCT store_email) AS BIGINT) AS stores
    FROM typed_sales
    GROUP BY 1
)
