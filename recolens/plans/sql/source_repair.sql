WITH counts AS (
SELECT 'related_videos' AS table_name, (SELECT count(*) FROM related_videos) AS input_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM related_videos)) AS different_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM related_videos) WHERE creation_date IS NOT NULL AND relatedToVideoId IS NOT NULL AND rank IS NOT NULL GROUP BY creation_date, relatedToVideoId, rank HAVING count(*) > 1)) AS conflicting_rows
UNION ALL
SELECT 'videos' AS table_name, (SELECT count(*) FROM videos) AS input_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM videos)) AS different_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM videos) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS conflicting_rows
UNION ALL
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS input_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) AS different_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM categories) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS conflicting_rows
UNION ALL
SELECT 'user_urls' AS table_name, (SELECT count(*) FROM user_urls) AS input_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM user_urls)) AS different_rows,
  0 AS conflicting_rows
UNION ALL
SELECT 'resolved_urls' AS table_name, (SELECT count(*) FROM resolved_urls) AS input_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM resolved_urls)) AS different_rows,
  0 AS conflicting_rows
UNION ALL
SELECT 'channel_relations' AS table_name, (SELECT count(*) FROM channel_relations) AS input_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_relations)) AS different_rows,
  0 AS conflicting_rows
UNION ALL
SELECT 'channel_snapshots' AS table_name, (SELECT count(*) FROM channel_snapshots) AS input_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_snapshots)) AS different_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM channel_snapshots) WHERE creation_date IS NOT NULL AND id IS NOT NULL GROUP BY creation_date, id HAVING count(*) > 1)) AS conflicting_rows
)
SELECT table_name, input_rows, input_rows - different_rows AS repeated_rows, CAST(conflicting_rows AS BIGINT) AS conflicting_rows,
  CAST(different_rows - conflicting_rows AS BIGINT) AS kept_rows
FROM counts
