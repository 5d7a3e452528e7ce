SELECT v.id AS video_id, v.snippet.publishedAt AS published_at, v.snippet.channelId AS channel_id,
  v.snippet.categoryId AS category_id, v.snippet.title AS title
FROM videos v
