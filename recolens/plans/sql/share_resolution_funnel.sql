-- needs: link_parts
, video_facts AS (
  SELECT id, bool_or(snippet.channelId IS NOT NULL) AS has_channel FROM videos GROUP BY 1
), url_facts AS (
  SELECT p.url,
    bool_or(coalesce(p.host = 'www.video.example', false)) AS host_ok,
    bool_or(coalesce(p.host = 'www.video.example', false) AND f.id IS NOT NULL) AS video_ok,
    bool_or(coalesce(p.host = 'www.video.example', false) AND coalesce(f.has_channel, false)) AS channel_ok
  FROM link_parts p LEFT JOIN video_facts f ON f.id = p.video_param GROUP BY 1
)
SELECT u.creation_date, CAST(count(*) AS BIGINT) AS link_rows, CAST(count(uf.url) AS BIGINT) AS resolved_rows,
  CAST(count(*) FILTER (WHERE uf.host_ok) AS BIGINT) AS host_rows,
  CAST(count(*) FILTER (WHERE uf.video_ok) AS BIGINT) AS video_rows,
  CAST(count(*) FILTER (WHERE uf.channel_ok) AS BIGINT) AS channel_rows
FROM user_urls u LEFT JOIN url_facts uf ON uf.url = u.url
GROUP BY 1
