-- needs: co_audience
, ranked AS (
  SELECT creation_date, channel_1 AS channel_id, channel_2 AS partner_channel_id, common_users_count,
    row_number() OVER (PARTITION BY creation_date, channel_1 ORDER BY common_users_count DESC, channel_2 ASC) AS partner_rank
  FROM co_audience WHERE channel_1 <> channel_2
)
SELECT creation_date, channel_id, CAST(partner_rank AS INTEGER) AS partner_rank, partner_channel_id, common_users_count
FROM ranked WHERE partner_rank <= 10
