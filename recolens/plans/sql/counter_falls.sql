WITH snaps AS (
  SELECT creation_date, id AS channel_id, statistics.viewcount AS view, statistics.subscribercount AS subscriber, statistics.videocount AS video, statistics.commentcount AS comment,
    count(*) OVER (PARTITION BY id, creation_date) AS day_rows
  FROM channel_snapshots
), prev AS (
  SELECT *, lag(creation_date) OVER w AS previous_date, lag(day_rows) OVER w AS previous_rows,
    lag(view) OVER w AS p_view, lag(subscriber) OVER w AS p_subscriber, lag(video) OVER w AS p_video, lag(comment) OVER w AS p_comment
  FROM snaps WINDOW w AS (PARTITION BY channel_id ORDER BY creation_date)
), settled AS (
  SELECT * FROM prev WHERE day_rows = 1 AND coalesce(previous_rows, 1) = 1
)
SELECT creation_date, channel_id, 'view' AS counter, previous_date, p_view AS previous_value, view AS value
FROM settled WHERE view < p_view
UNION ALL
SELECT creation_date, channel_id, 'subscriber' AS counter, previous_date, p_subscriber AS previous_value, subscriber AS value
FROM settled WHERE subscriber < p_subscriber
UNION ALL
SELECT creation_date, channel_id, 'video' AS counter, previous_date, p_video AS previous_value, video AS value
FROM settled WHERE video < p_video
UNION ALL
SELECT creation_date, channel_id, 'comment' AS counter, previous_date, p_comment AS previous_value, comment AS value
FROM settled WHERE comment < p_comment
