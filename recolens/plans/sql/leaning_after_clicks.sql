-- needs: edges, labels
, weights AS (
  SELECT seed_channel_id AS a, recommended_channel_id AS b, count(*) AS w
  FROM edges WHERE seed_channel_id IS NOT NULL AND recommended_channel_id IS NOT NULL GROUP BY 1, 2
), steps AS (
  SELECT a, b, w / sum(w) OVER (PARTITION BY a) AS share FROM weights
  UNION ALL SELECT DISTINCT b, b, 1.0 FROM weights WHERE b NOT IN (SELECT a FROM weights)
), latest AS (SELECT channel_id, max_by(political_leaning, related_date) AS side FROM labels GROUP BY 1
), v0 AS (
  SELECT DISTINCT a AS channel_id, CASE WHEN side = 'RIGHT' THEN 1.0 ELSE 0 END AS r, CASE WHEN side = 'LEFT' THEN 1.0 ELSE 0 END AS l
  FROM steps LEFT JOIN latest ON latest.channel_id = a
), v1 AS (SELECT a AS channel_id, sum(share * r) AS r, sum(share * l) AS l FROM steps JOIN v0 ON v0.channel_id = b GROUP BY 1
), v2 AS (SELECT a AS channel_id, sum(share * r) AS r, sum(share * l) AS l FROM steps JOIN v1 ON v1.channel_id = b GROUP BY 1
), v3 AS (SELECT a AS channel_id, sum(share * r) AS r, sum(share * l) AS l FROM steps JOIN v2 ON v2.channel_id = b GROUP BY 1
), v4 AS (SELECT a AS channel_id, sum(share * r) AS r, sum(share * l) AS l FROM steps JOIN v3 ON v3.channel_id = b GROUP BY 1
), v5 AS (SELECT a AS channel_id, sum(share * r) AS r, sum(share * l) AS l FROM steps JOIN v4 ON v4.channel_id = b GROUP BY 1
)
SELECT channel_id, CAST(clicks AS INTEGER) AS clicks, CAST(r AS DOUBLE) AS right_share, CAST(l AS DOUBLE) AS left_share FROM (
  SELECT *, 1 AS clicks FROM v1 UNION ALL SELECT *, 2 FROM v2 UNION ALL SELECT *, 3 FROM v3
  UNION ALL SELECT *, 4 FROM v4 UNION ALL SELECT *, 5 FROM v5)
