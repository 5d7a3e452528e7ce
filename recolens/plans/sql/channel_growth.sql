-- needs: stats
, ends AS (
  SELECT channel_id,
    first_value(cumulative_view_count) OVER (PARTITION BY channel_id ORDER BY creation_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_views,
    last_value(cumulative_view_count) OVER (PARTITION BY channel_id ORDER BY creation_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_views
  FROM stats
), ends_one AS (
  SELECT DISTINCT channel_id, first_views, last_views FROM ends
)
SELECT s.channel_id, CAST(count(*) AS BIGINT) AS snapshot_days, min(s.creation_date) AS first_date,
  max(s.creation_date) AS last_date, any_value(e.first_views) AS first_views, any_value(e.last_views) AS last_views,
  CAST(sum(s.view_count) AS BIGINT) AS views_gained, CAST(sum(s.subscriber_count) AS BIGINT) AS subscribers_gained,
  CAST(sum(s.video_count) AS BIGINT) AS videos_gained, CAST(sum(s.comment_count) AS BIGINT) AS comments_gained
FROM stats s JOIN ends_one e ON e.channel_id = s.channel_id
GROUP BY 1
