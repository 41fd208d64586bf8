-- uses: mart_customers
-- The ten highest spenders.
SELECT * FROM mart_customers WHERE spend_rank <= 10 ORDER BY spend_rank
