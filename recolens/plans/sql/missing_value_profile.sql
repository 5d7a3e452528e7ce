-- One row per string column or string struct field of the seven sources.
SELECT 'related_videos.relatedToVideoId' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE relatedToVideoId IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE relatedToVideoId = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE relatedToVideoId <> '' AND regexp_matches(relatedToVideoId, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE relatedToVideoId IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM related_videos
UNION ALL
SELECT 'related_videos.id.videoId' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE id.videoId IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE id.videoId = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE id.videoId <> '' AND regexp_matches(id.videoId, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE id.videoId IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM related_videos
UNION ALL
SELECT 'videos.id' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE id = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE id <> '' AND regexp_matches(id, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE id IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM videos
UNION ALL
SELECT 'videos.snippet.publishedAt' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE snippet.publishedAt IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE snippet.publishedAt = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE snippet.publishedAt <> '' AND regexp_matches(snippet.publishedAt, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE snippet.publishedAt IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM videos
UNION ALL
SELECT 'videos.snippet.channelId' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE snippet.channelId IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE snippet.channelId = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE snippet.channelId <> '' AND regexp_matches(snippet.channelId, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE snippet.channelId IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM videos
UNION ALL
SELECT 'videos.snippet.categoryId' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE snippet.categoryId IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE snippet.categoryId = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE snippet.categoryId <> '' AND regexp_matches(snippet.categoryId, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE snippet.categoryId IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM videos
UNION ALL
SELECT 'videos.snippet.title' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE snippet.title IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE snippet.title = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE snippet.title <> '' AND regexp_matches(snippet.title, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE snippet.title IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM videos
UNION ALL
SELECT 'categories.id' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE id = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE id <> '' AND regexp_matches(id, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE id IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM categories
UNION ALL
SELECT 'categories.title' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE title = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE title <> '' AND regexp_matches(title, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE title IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM categories
UNION ALL
SELECT 'user_urls.user_id' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE user_id = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE user_id <> '' AND regexp_matches(user_id, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE user_id IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM user_urls
UNION ALL
SELECT 'user_urls.url' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE url IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE url = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE url <> '' AND regexp_matches(url, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE url IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM user_urls
UNION ALL
SELECT 'resolved_urls.url' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE url IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE url = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE url <> '' AND regexp_matches(url, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE url IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM resolved_urls
UNION ALL
SELECT 'resolved_urls.validated_url' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE validated_url IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE validated_url = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE validated_url <> '' AND regexp_matches(validated_url, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE validated_url IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM resolved_urls
UNION ALL
SELECT 'channel_snapshots.id' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE id = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE id <> '' AND regexp_matches(id, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE id IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM channel_snapshots
UNION ALL
SELECT 'channel_relations.related_channel_id' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE related_channel_id IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE related_channel_id = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE related_channel_id <> '' AND regexp_matches(related_channel_id, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE related_channel_id IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM channel_relations
UNION ALL
SELECT 'channel_relations.graph_channel_id' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE graph_channel_id IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE graph_channel_id = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE graph_channel_id <> '' AND regexp_matches(graph_channel_id, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE graph_channel_id IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM channel_relations
UNION ALL
SELECT 'channel_relations.relationship' AS column_name, CAST(count(*) AS BIGINT) AS table_rows,
  CAST(count(*) FILTER (WHERE relationship IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE relationship = '') AS BIGINT) AS empty_values,
  CAST(count(*) FILTER (WHERE relationship <> '' AND regexp_matches(relationship, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) AS BIGINT) AS edged_values,
  CAST(count(*) FILTER (WHERE relationship IN ('NULL', 'Null Value')) AS BIGINT) AS sentinel_values
FROM channel_relations
