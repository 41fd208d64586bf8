-- uses: typed_sales
-- Sales by ISO weekday.
SELECT
    iso_day_of_week, iso_day_of_week IN (6, 7) AS is_weekend, sales, units_sold,
    CAST(CAST(rev AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue,
    CAST(CAST(sign(rev) * ((2 * abs(rev) + sales) // (2 * sales)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS average_ticket
FROM (
    SELECT CAST(isodow(sale_date) AS INTEGER) AS iso_day_of_week, CAST(count(*) AS BIGINT) AS sales,
        CAST(sum(sale_quantity) AS BIGINT) AS units_sold, CAST(sum(sale_total_price) * 100 AS HUGEINT) AS rev
    FROM typed_sales WHERE sale_date IS NOT NULL GROUP BY 1
)
