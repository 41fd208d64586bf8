-- uses: typed_sales
-- Lines charged differently from unit price times quantity, with the discount percentage.
SELECT
    source_file, source_row, list_amount, sale_total_price,
    CASE WHEN list_amount <> 0 THEN CAST(CAST(sign(d) * sign(l) * ((2 * abs(d) * 10000 + abs(l)) // (2 * abs(l))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS discount_pct
FROM (
    SELECT *, CAST((list_amount - sale_total_price) * 100 AS HUGEINT) AS d, CAST(list_amount * 100 AS HUGEINT) AS l
    FROM (
        SELECT source_file, source_row, CAST(product_price * sale_quantity AS DECIMAL(18,2)) AS list_amount, sale_total_price
        FROM typed_sales
        WHERE product_price IS NOT NULL AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL
    )
    WHERE list_amount <> sale_total_price
)
