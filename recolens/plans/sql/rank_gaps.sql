SELECT creation_date, relatedToVideoId AS seed_video_id, CAST(count(*) AS BIGINT) AS row_count, max(rank) AS max_rank,
  CAST(CASE WHEN max(rank) >= 1 THEN max(rank) - count(DISTINCT rank) FILTER (WHERE rank >= 1) ELSE 0 END AS BIGINT) AS missing_ranks,
  CAST(count(rank) - count(DISTINCT rank) AS BIGINT) AS repeated_ranks
FROM related_videos WHERE relatedToVideoId IS NOT NULL
GROUP BY 1, 2
