WITH entries AS (
  SELECT DISTINCT creation_date, relatedToVideoId AS seed_video_id, id.videoId AS video_id
  FROM related_videos WHERE relatedToVideoId IS NOT NULL AND id.videoId IS NOT NULL
), lists AS (
  SELECT creation_date, seed_video_id, list(video_id) AS videos,
    lag(creation_date) OVER w AS previous_date, lag(list(video_id)) OVER w AS previous
  FROM entries GROUP BY 1, 2
  WINDOW w AS (PARTITION BY seed_video_id ORDER BY creation_date)
)
SELECT creation_date, seed_video_id, previous_date,
  len(list_intersect(videos, previous)) AS kept_videos,
  len(videos) - len(list_intersect(videos, previous)) AS added_videos,
  len(previous) - len(list_intersect(videos, previous)) AS dropped_videos
FROM lists WHERE previous_date IS NOT NULL
