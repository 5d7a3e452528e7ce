SELECT r.creation_date, r.relatedToVideoId AS seed_video_id, r.id.videoId AS recommended_video_id, r.rank
FROM related_videos r
WHERE r.creation_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
