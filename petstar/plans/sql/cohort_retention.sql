-- uses: typed_sales
-- Monthly acquisition cohorts and how many of each buy in every later month.
SELECT
    cohort_month,
    months_since,
    active_customers,
    CAST(max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS BIGINT) AS cohort_size
FROM (
    SELECT
        cohort_month,
        CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since,
        CAST(count(*) AS BIGINT) AS active_customers
    FROM (
        SELECT customer_email, month, min(month) OVER (PARTITION BY customer_email) AS cohort_month
        FROM (
            SELECT DISTINCT customer_email, CAST(date_trunc('month', sale_date) AS DATE) AS month
            FROM typed_sales
            WHERE customer_email IS NOT NULL AND customer_email <> '' AND sale_date IS NOT NULL
        )
    )
    GROUP BY 1, 2
)
