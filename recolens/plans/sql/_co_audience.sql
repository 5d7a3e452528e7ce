-- needs: shares, calendar
-- Common users of every ordered channel pair in each day's 60-day window.
co_audience AS (
  SELECT c.d AS creation_date, a.channel_id AS channel_1, b.channel_id AS channel_2,
    CAST(count(DISTINCT a.user_id) AS BIGINT) AS common_users_count
  FROM calendar c
  JOIN shares a ON a.creation_date BETWEEN c.d - 59 AND c.d
  JOIN shares b ON b.user_id = a.user_id AND b.creation_date BETWEEN c.d - 59 AND c.d
  GROUP BY 1, 2, 3
)
