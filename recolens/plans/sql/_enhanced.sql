enhanced AS (
  SELECT creation_date, id AS channel_id,
    CASE WHEN statistics.viewcount - lag(statistics.viewcount) OVER w > 0
         THEN statistics.viewcount - lag(statistics.viewcount) OVER w ELSE 0 END AS view_count,
    statistics.viewcount AS cumulative_view_count,
    CASE WHEN statistics.subscribercount - lag(statistics.subscribercount) OVER w > 0
         THEN statistics.subscribercount - lag(statistics.subscribercount) OVER w ELSE 0 END AS subscriber_count,
    statistics.subscribercount AS cumulative_subscriber_count,
    CASE WHEN statistics.videocount - lag(statistics.videocount) OVER w > 0
         THEN statistics.videocount - lag(statistics.videocount) OVER w ELSE 0 END AS video_count,
    statistics.videocount AS cumulative_video_count,
    CASE WHEN statistics.commentcount - lag(statistics.commentcount) OVER w > 0
         THEN statistics.commentcount - lag(statistics.commentcount) OVER w ELSE 0 END AS comment_count,
    statistics.commentcount AS cumulative_comment_count
  FROM channel_snapshots
  WINDOW w AS (PARTITION BY id ORDER BY creation_date)
)
