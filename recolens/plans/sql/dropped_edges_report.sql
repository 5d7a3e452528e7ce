WITH video_facts AS (
  SELECT v.id AS vid, bool_or(c.id IS NOT NULL) AS in_catalog
  FROM videos v LEFT JOIN categories c ON c.id = coalesce(v.snippet.categoryId, 'NULL')
  WHERE v.id IS NOT NULL GROUP BY 1
), crawl AS (
  SELECT r.creation_date, s.vid AS seed_known, s.in_catalog AS seed_cat, t.vid AS rec_known, t.in_catalog AS rec_cat
  FROM related_videos r
  LEFT JOIN video_facts s ON s.vid = r.relatedToVideoId
  LEFT JOIN video_facts t ON t.vid = r.id.videoId
  WHERE r.creation_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
)
SELECT creation_date AS recommendation_date, CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(*) FILTER (WHERE seed_known IS NOT NULL AND rec_known IS NOT NULL AND seed_cat AND rec_cat) AS BIGINT) AS kept_rows,
  CAST(count(*) FILTER (WHERE seed_known IS NULL) AS BIGINT) AS missing_seed_rows,
  CAST(count(*) FILTER (WHERE seed_known IS NOT NULL AND rec_known IS NULL) AS BIGINT) AS missing_recommended_rows,
  CAST(count(*) FILTER (WHERE seed_known IS NOT NULL AND rec_known IS NOT NULL AND NOT (seed_cat AND rec_cat)) AS BIGINT) AS no_category_rows
FROM crawl GROUP BY 1
