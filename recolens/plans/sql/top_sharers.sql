-- needs: shares
, per_user AS (
  SELECT user_id, count(DISTINCT channel_id) AS channel_count, count(DISTINCT creation_date) AS day_count,
    count(*) AS share_count
  FROM shares WHERE user_id IS NOT NULL GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY channel_count DESC, share_count DESC, user_id ASC) AS position FROM per_user
)
SELECT CAST(position AS INTEGER) AS position, user_id, CAST(channel_count AS BIGINT) AS channel_count,
  CAST(day_count AS BIGINT) AS day_count, CAST(share_count AS BIGINT) AS share_count
FROM ranked WHERE position <= 100
