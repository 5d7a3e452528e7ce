SELECT s.creation_date, s.id AS channel_id, s.statistics.viewcount AS view_count,
  lag(s.statistics.viewcount, 1, s.statistics.viewcount) OVER (PARTITION BY s.id ORDER BY s.creation_date, s.statistics.viewcount NULLS FIRST) AS previous_view_count
FROM channel_snapshots s
