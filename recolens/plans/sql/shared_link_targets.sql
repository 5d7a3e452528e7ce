-- needs: link_parts
SELECT DISTINCT p.url, v.id AS video_id, v.snippet.channelId AS channel_id
FROM link_parts p JOIN videos v ON v.id = p.video_param
WHERE p.host = 'www.video.example'
