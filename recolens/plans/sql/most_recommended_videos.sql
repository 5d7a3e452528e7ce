-- needs: edges
, counts AS (
  SELECT recommendation_date, recommended_video_id, count(DISTINCT seed_video_id) AS seed_count, min(rank) AS best_rank
  FROM edges GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY recommendation_date ORDER BY seed_count DESC, recommended_video_id ASC) AS position
  FROM counts
)
SELECT recommendation_date, CAST(position AS INTEGER) AS position, recommended_video_id,
  CAST(seed_count AS BIGINT) AS seed_count, best_rank
FROM ranked WHERE position <= 20
