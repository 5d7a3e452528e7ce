-- needs: shares, labels, calendar
, shared AS (
  SELECT DISTINCT c.d, s.user_id, s.channel_id
  FROM calendar c JOIN shares s ON s.creation_date BETWEEN c.d - 59 AND c.d
  WHERE s.user_id IS NOT NULL
), sided AS (
  SELECT s.*, CAST(coalesce(l.political_leaning = 'RIGHT', false) AS INTEGER) AS r, CAST(coalesce(l.political_leaning = 'LEFT', false) AS INTEGER) AS l
  FROM shared s LEFT JOIN labels l ON l.related_date = s.d AND l.channel_id = s.channel_id
), others AS (
  SELECT d, channel_id, sum(r) OVER user_day - r AS r, sum(l) OVER user_day - l AS l
  FROM sided WINDOW user_day AS (PARTITION BY d, user_id)
)
SELECT d AS creation_date, channel_id, count(*) AS user_count,
  count(*) FILTER (r > 0 AND l = 0) AS right_only_users, count(*) FILTER (l > 0 AND r = 0) AS left_only_users,
  count(*) FILTER (r > 0 AND l > 0) AS both_sides_users, count(*) FILTER (r = 0 AND l = 0) AS unlabelled_users
FROM others GROUP BY 1, 2
