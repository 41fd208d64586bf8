-- uses: mart_time
-- The whole series, months before years, NULL period first.
SELECT * FROM mart_time ORDER BY period_type, period_start NULLS FIRST
