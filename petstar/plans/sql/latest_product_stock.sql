-- uses: _typed_landed
-- Stock level of the newest sale record per source product id.
SELECT sale_product_id, stock_quantity, observed_on, observations
FROM (
    SELECT sale_product_id, product_quantity AS stock_quantity, sale_date AS observed_on,
        CAST(count(*) OVER (PARTITION BY sale_product_id) AS BIGINT) AS observations,
        row_number() OVER (PARTITION BY sale_product_id ORDER BY sale_date DESC NULLS LAST, landed_at DESC, source_file DESC,
            try_cast(nullif(regexp_extract(id, '^[ \t\n\f\r\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\f\r\x0B]*$', 1), '') AS INTEGER) DESC NULLS LAST,
            product_quantity ASC) AS pick
    FROM typed_landed
    WHERE sale_product_id IS NOT NULL AND product_quantity IS NOT NULL
)
WHERE pick = 1
