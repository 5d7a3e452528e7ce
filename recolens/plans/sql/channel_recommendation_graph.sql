-- needs: edges
SELECT recommendation_date, seed_channel_id, recommended_channel_id, CAST(count(*) AS BIGINT) AS edge_count,
  CAST(count(DISTINCT seed_video_id) AS BIGINT) AS seed_videos, min(rank) AS best_rank
FROM edges WHERE seed_channel_id IS NOT NULL AND recommended_channel_id IS NOT NULL
GROUP BY 1, 2, 3
