-- needs: edges, co_audience, labels, stats
dataset AS (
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
  LEFT JOIN co_audience su ON su.creation_date = e.recommendation_date
    AND su.channel_1 = e.seed_channel_id AND su.channel_2 = e.seed_channel_id
  LEFT JOIN co_audience ru ON ru.creation_date = e.recommendation_date
    AND ru.channel_1 = e.recommended_channel_id AND ru.channel_2 = e.recommended_channel_id
  LEFT JOIN co_audience cu ON cu.creation_date = e.recommendation_date
    AND cu.channel_1 = e.seed_channel_id AND cu.channel_2 = e.recommended_channel_id
  LEFT JOIN labels sl ON sl.related_date = e.recommendation_date AND sl.channel_id = e.seed_channel_id
  LEFT JOIN labels rl ON rl.related_date = e.recommendation_date AND rl.channel_id = e.recommended_channel_id
  LEFT JOIN stats ss ON ss.creation_date = e.recommendation_date AND ss.channel_id = e.seed_channel_id
  LEFT JOIN stats rs ON rs.creation_date = e.recommendation_date AND rs.channel_id = e.recommended_channel_id
)
