WITH crawl AS (
  SELECT creation_date, relatedToVideoId AS a, id.videoId AS b FROM related_videos
  WHERE creation_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
), mentions AS (
  SELECT creation_date, a AS video_id FROM crawl WHERE a IS NOT NULL
  UNION ALL
  SELECT creation_date, b FROM crawl WHERE b IS NOT NULL AND (a IS NULL OR a <> b)
)
SELECT video_id, CAST(count(*) AS BIGINT) AS row_count, min(creation_date) AS first_seen, max(creation_date) AS last_seen
FROM mentions WHERE video_id NOT IN (SELECT id FROM videos WHERE id IS NOT NULL)
GROUP BY 1
