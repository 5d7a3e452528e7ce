WITH days AS (
  SELECT DISTINCT id AS channel_id, creation_date FROM channel_snapshots
), gaps AS (
  SELECT channel_id, lag(creation_date) OVER (PARTITION BY channel_id ORDER BY creation_date) AS gap_after,
    creation_date AS gap_before
  FROM days
)
SELECT channel_id, gap_after, gap_before, CAST(gap_before - gap_after - 1 AS INTEGER) AS missing_days
FROM gaps WHERE gap_before - gap_after > 1
