-- needs: catalog
edges AS (
  SELECT r.creation_date AS recommendation_date,
    s.video_id AS seed_video_id, s.published_at AS seed_published_at,
    s.channel_id AS seed_channel_id, s.category_title AS category_seed,
    t.video_id AS recommended_video_id, t.published_at AS recommended_published_at,
    t.channel_id AS recommended_channel_id, t.category_title AS category_recommended,
    r.rank AS rank
  FROM related_videos r
  JOIN catalog s ON s.video_id = r.relatedToVideoId
  JOIN catalog t ON t.video_id = r.id.videoId
  WHERE r.creation_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
)
