-- uses: mart_stores
-- The five stores with most revenue.
SELECT * FROM mart_stores WHERE revenue_rank <= 5 ORDER BY revenue_rank
