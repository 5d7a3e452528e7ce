-- needs: edges, labels, stats, link_parts
, shifted_shares AS (
  SELECT DISTINCT u.user_id, v.snippet.channelId AS channel_id, u.creation_date
  FROM user_urls u
  JOIN link_parts p ON p.url = u.url
  JOIN videos v ON v.id = p.video_param
  WHERE p.host = 'www.video.example' AND v.snippet.channelId IS NOT NULL
    AND u.creation_date BETWEEN DATE '2019-10-21' - 59 AND DATE '2020-02-21'
), shifted_calendar AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2019-10-21', DATE '2020-02-22', INTERVAL 1 DAY) t(d)
), shifted_co_audience AS (
  SELECT c.d AS creation_date, a.channel_id AS channel_1, b.channel_id AS channel_2,
    CAST(count(DISTINCT a.user_id) AS BIGINT) AS common_users_count
  FROM shifted_calendar c
  JOIN shifted_shares a ON a.creation_date BETWEEN c.d - 59 AND c.d
  JOIN shifted_shares b ON b.user_id = a.user_id AND b.creation_date BETWEEN c.d - 59 AND c.d
  GROUP BY 1, 2, 3
)
SELECT e.*,
  su.common_users_count AS seed_user_count,
  ru.common_users_count AS recommended_user_count,
  cu.common_users_count AS common_user_count,
  sl.political_leaning AS seed_political_leaning,
  rl.political_leaning AS recommended_political_leaning,
    ss.view_count AS seed_view_count,
    rs.view_count AS recommended_view_count,
    ss.cumulative_view_count AS seed_cumulative_view_count,
    rs.cumulative_view_count AS recommended_cumulative_view_count,
    ss.subscriber_count AS seed_subscriber_count,
    rs.subscriber_count AS recommended_subscriber_count,
    ss.cumulative_subscriber_count AS seed_cumulative_subscriber_count,
    rs.cumulative_subscriber_count AS recommended_cumulative_subscriber_count,
    ss.video_count AS seed_video_count,
    rs.video_count AS recommended_video_count,
    ss.cumulative_video_count AS seed_cumulative_video_count,
    rs.cumulative_video_count AS recommended_cumulative_video_count,
    ss.comment_count AS seed_comment_count,
    rs.comment_count AS recommended_comment_count,
    ss.cumulative_comment_count AS seed_cumulative_comment_count,
    rs.cumulative_comment_count AS recommended_cumulative_comment_count
FROM edges e
LEFT JOIN shifted_co_audience su ON su.creation_date = e.recommendation_date
  AND su.channel_1 = e.seed_channel_id AND su.channel_2 = e.seed_channel_id
LEFT JOIN shifted_co_audience ru ON ru.creation_date = e.recommendation_date
  AND ru.channel_1 = e.recommended_channel_id AND ru.channel_2 = e.recommended_channel_id
LEFT JOIN shifted_co_audience cu ON cu.creation_date = e.recommendation_date
  AND cu.channel_1 = e.seed_channel_id AND cu.channel_2 = e.recommended_channel_id
LEFT JOIN labels sl ON sl.related_date = e.recommendation_date AND sl.channel_id = e.seed_channel_id
LEFT JOIN labels rl ON rl.related_date = e.recommendation_date AND rl.channel_id = e.recommended_channel_id
LEFT JOIN stats ss ON ss.creation_date = e.recommendation_date AND ss.channel_id = e.seed_channel_id
LEFT JOIN stats rs ON rs.creation_date = e.recommendation_date AND rs.channel_id = e.recommended_channel_id
