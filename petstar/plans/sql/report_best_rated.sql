-- uses: mart_quality
-- The ten best-rated product groups.
SELECT * FROM mart_quality WHERE best_rating_rank <= 10 ORDER BY best_rating_rank
