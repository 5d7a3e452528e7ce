-- needs: link_parts
-- Distinct (user, channel, day) shares over the share days of the default windows.
shares AS (
  SELECT DISTINCT u.user_id, v.snippet.channelId AS channel_id, u.creation_date
  FROM user_urls u
  JOIN link_parts p ON p.url = u.url
  JOIN videos v ON v.id = p.video_param
  WHERE p.host = 'www.video.example'
    AND v.snippet.channelId IS NOT NULL
    AND u.creation_date BETWEEN DATE '2019-10-20' - 59 AND DATE '2020-02-20'
)
