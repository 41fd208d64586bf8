-- uses: typed_sales
-- Buyers' pet type against the animal group they buy for, with unit shares.
SELECT customer_pet_type, pet_category, sales, units_sold,
    CASE WHEN sum(units_sold) OVER (PARTITION BY customer_pet_type) <> 0
        THEN CAST(units_sold AS DOUBLE) / CAST(sum(units_sold) OVER (PARTITION BY customer_pet_type) AS DOUBLE) END AS unit_share
FROM (
    SELECT customer_pet_type, pet_category, CAST(count(*) AS BIGINT) AS sales, CAST(sum(coalesce(sale_quantity, 0)) AS BIGINT) AS units_sold
    FROM typed_sales GROUP BY 1, 2
)
