-- uses: mart_suppliers
-- The five suppliers with most revenue.
SELECT * FROM mart_suppliers WHERE revenue_rank <= 5 ORDER BY revenue_rank
