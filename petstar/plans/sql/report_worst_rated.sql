-- uses: mart_quality
-- The ten worst-rated product groups.
SELECT * FROM mart_quality WHERE worst_rating_rank <= 10 ORDER BY worst_rating_rank
