-- uses: _typed_landed
-- Per sale month: rows and revenue, and the part of them landed more than 3 days after the month's last day.
SELECT
    sale_month,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS revenue,
    CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
    CAST(coalesce(sum(sale_total_price) FILTER (WHERE late), 0) AS DECIMAL(18,2)) AS late_revenue,
    CAST(count(DISTINCT source_file) FILTER (WHERE late) AS BIGINT) AS late_files,
    CASE WHEN sum(sale_total_price) <> 0
        THEN CAST(CAST(coalesce(sum(sale_total_price) FILTER (WHERE late), 0) AS DECIMAL(18,2)) AS DOUBLE)
            / CAST(CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS DOUBLE)
    END AS late_revenue_share,
    max(landed_at) AS last_landed_at
FROM (
    SELECT
        CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
        source_file,
        landed_at,
        sale_total_price,
        CAST(landed_at AS DATE) > last_day(sale_date) + 3 AS late
    FROM typed_landed
    WHERE sale_date IS NOT NULL
)
GROUP BY sale_month
