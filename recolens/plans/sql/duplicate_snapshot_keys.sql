SELECT creation_date, id AS channel_id, CAST(count(*) AS BIGINT) AS row_count,
  count(DISTINCT row(statistics IS NULL, statistics)) > 1 AS conflicting
FROM channel_snapshots WHERE id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
