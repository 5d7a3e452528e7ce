-- needs: link_parts
, posts AS (
  SELECT DISTINCT u.user_id, p.video_param AS video_id, u.created_at
  FROM user_urls u JOIN link_parts p ON p.url = u.url
  WHERE u.user_id IS NOT NULL AND p.host = 'www.video.example' AND p.video_param IN (SELECT id FROM videos)
), posted AS (SELECT user_id, count(DISTINCT video_id) AS videos FROM posts GROUP BY 1)
SELECT a.user_id AS user_1, b.user_id AS user_2, count(DISTINCT a.video_id) AS video_count,
  any_value(p.videos) AS user_1_videos, any_value(q.videos) AS user_2_videos
FROM posts a JOIN posts b ON a.video_id = b.video_id AND a.user_id < b.user_id
  AND b.created_at BETWEEN a.created_at - INTERVAL 10 MINUTE AND a.created_at + INTERVAL 10 MINUTE
JOIN posted p ON p.user_id = a.user_id JOIN posted q ON q.user_id = b.user_id
GROUP BY 1, 2 HAVING count(DISTINCT a.video_id) >= 2
