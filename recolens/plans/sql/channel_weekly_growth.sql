-- needs: stats
SELECT channel_id, CAST(date_trunc('week', creation_date) AS DATE) AS week_start,
  CAST(sum(view_count) AS BIGINT) AS views_gained, CAST(sum(subscriber_count) AS BIGINT) AS subscribers_gained,
  CAST(sum(video_count) AS BIGINT) AS videos_gained, CAST(sum(comment_count) AS BIGINT) AS comments_gained
FROM stats
GROUP BY 1, 2
