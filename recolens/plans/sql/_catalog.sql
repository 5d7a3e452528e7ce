catalog AS (
  SELECT v.id AS video_id,
    CASE WHEN coalesce(v.snippet.publishedAt, '') = '' AND coalesce(v.snippet.channelId, '') = ''
         THEN NULL ELSE v.snippet.publishedAt END AS published_at,
    CASE WHEN coalesce(v.snippet.publishedAt, '') = '' AND coalesce(v.snippet.channelId, '') = ''
         THEN NULL ELSE v.snippet.channelId END AS channel_id,
    nullif(c.title, 'Null Value') AS category_title
  FROM videos v JOIN categories c ON c.id = coalesce(v.snippet.categoryId, 'NULL')
)
