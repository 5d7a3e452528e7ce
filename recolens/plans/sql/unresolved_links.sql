SELECT u.url, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT u.user_id) AS BIGINT) AS user_count,
  min(u.creation_date) AS first_seen, max(u.creation_date) AS last_seen
FROM user_urls u
WHERE u.url IS NOT NULL AND NOT EXISTS (SELECT 1 FROM resolved_urls r WHERE r.url = u.url)
GROUP BY 1
