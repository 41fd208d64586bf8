-- uses: mart_products
-- The ten product groups with most units sold.
SELECT * FROM mart_products WHERE sales_rank <= 10 ORDER BY sales_rank
