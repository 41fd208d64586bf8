-- Per file: rows dated more than 30 days before the file's landing day.
SELECT
    source_file,
    max(landed_at) AS landed_at,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count(sale_date) AS BIGINT) AS dated_rows,
    CAST(count(*) FILTER (WHERE date_diff('day', sale_date, CAST(landed_at AS DATE)) > 30) AS BIGINT) AS late_rows,
    CAST(max(date_diff('day', sale_date, CAST(landed_at AS DATE))) AS INTEGER) AS max_lag_days
FROM (
    SELECT
        source_file,
        landed_at,
        CASE WHEN regexp_matches(sale_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date
    FROM pet_sale_rows
)
GROUP BY source_file
