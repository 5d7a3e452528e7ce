-- needs: edges
SELECT recommendation_date, seed_video_id, rank, CAST(count(*) AS BIGINT) AS row_count
FROM edges
WHERE recommendation_date IS NOT NULL AND seed_video_id IS NOT NULL AND rank IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
