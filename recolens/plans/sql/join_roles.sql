SELECT r.creation_date AS recommendation_date, r.relatedToVideoId AS seed_video_id,
  s.snippet.channelId AS seed_channel_id, r.id.videoId AS recommended_video_id,
  t.snippet.channelId AS recommended_channel_id, r.rank AS rank
FROM related_videos r
JOIN videos s ON s.id = r.relatedToVideoId
JOIN videos t ON t.id = r.id.videoId
WHERE r.creation_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
