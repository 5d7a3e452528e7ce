-- needs: link_parts
, posts AS (
  SELECT p.video_param AS video_id, u.created_at, u.tweet_id, u.user_id
  FROM user_urls u JOIN link_parts p ON p.url = u.url
  WHERE p.host = 'www.video.example' AND p.video_param IN (SELECT id FROM videos)
), gaps AS (
  SELECT *, CASE WHEN created_at <= lag(created_at) OVER w + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS begins
  FROM posts WINDOW w AS (PARTITION BY video_id ORDER BY created_at)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY video_id ORDER BY created_at) AS burst FROM gaps
)
SELECT video_id, min(created_at) AS burst_start, max(created_at) AS burst_end,
  count(DISTINCT tweet_id) AS post_count, count(DISTINCT user_id) AS user_count,
  first(user_id ORDER BY created_at, user_id) FILTER (user_id IS NOT NULL) AS first_user_id
FROM numbered GROUP BY video_id, burst
