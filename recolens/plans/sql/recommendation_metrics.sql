-- needs: dataset
SELECT recommendation_date, seed_video_id, rank,
  seed_view_count,
  recommended_view_count,
  seed_cumulative_view_count,
  recommended_cumulative_view_count,
  seed_subscriber_count,
  recommended_subscriber_count,
  seed_cumulative_subscriber_count,
  recommended_cumulative_subscriber_count,
  seed_video_count,
  recommended_video_count,
  seed_cumulative_video_count,
  recommended_cumulative_video_count,
  seed_comment_count,
  recommended_comment_count,
  seed_cumulative_comment_count,
  recommended_cumulative_comment_count
FROM dataset
