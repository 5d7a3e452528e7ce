-- needs: edges, link_parts
, days AS (
  SELECT CAST(unnest(generate_series(DATE '2019-10-20', DATE '2020-02-20', INTERVAL 1 DAY)) AS DATE) AS day
), lags AS (SELECT CAST(unnest(generate_series(-14, 14)) AS INTEGER) AS lag_days
), recommendations AS (
  SELECT recommended_channel_id AS channel_id, recommendation_date AS day, count(*) AS n
  FROM edges WHERE recommended_channel_id IS NOT NULL GROUP BY 1, 2
), sharers AS (
  SELECT v.snippet.channelId AS channel_id, u.creation_date AS day, count(DISTINCT u.user_id) AS n
  FROM user_urls u JOIN link_parts p ON p.url = u.url JOIN videos v ON v.id = p.video_param
  WHERE p.host = 'www.video.example' AND v.snippet.channelId IS NOT NULL AND u.user_id IS NOT NULL GROUP BY 1, 2
), both_series AS (
  SELECT c.channel_id, l.lag_days, coalesce(r.n, 0) AS x, coalesce(s.n, 0) AS y
  FROM (SELECT DISTINCT channel_id FROM recommendations) c CROSS JOIN lags l CROSS JOIN days d
  LEFT JOIN recommendations r ON r.channel_id = c.channel_id AND r.day = d.day
  LEFT JOIN sharers s ON s.channel_id = c.channel_id AND s.day = d.day - l.lag_days
)
SELECT channel_id, lag_days, corr(x, y) AS correlation FROM both_series
GROUP BY 1, 2 HAVING min(x) < max(x) AND min(y) < max(y)
