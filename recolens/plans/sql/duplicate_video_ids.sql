SELECT id AS video_id, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT row(snippet IS NULL, snippet)) AS BIGINT) AS distinct_rows
FROM videos WHERE id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
