-- uses: mart_quality
-- The ten product groups with the highest mean review counter.
SELECT * FROM mart_quality WHERE review_count_rank <= 10 ORDER BY review_count_rank
