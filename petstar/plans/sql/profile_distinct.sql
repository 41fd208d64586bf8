-- uses: dim_product
-- Distinct dates, product groups, product snapshots, emails, files and sale identities.
SELECT
    CAST(count(DISTINCT sale_date) AS BIGINT) AS sale_dates,
    CAST((SELECT count(*) FROM (SELECT DISTINCT product_name, product_category FROM typed_sales)) AS BIGINT) AS product_groups,
    CAST((SELECT count(*) FROM dim_product) AS BIGINT) AS product_snapshots,
    CAST(count(DISTINCT customer_email) AS BIGINT) AS emails,
    CAST(count(DISTINCT source_file) AS BIGINT) AS files,
    CAST((SELECT count(*) FROM (SELECT DISTINCT source_file, source_row FROM typed_sales)) AS BIGINT) AS sale_identities
FROM typed_sales
