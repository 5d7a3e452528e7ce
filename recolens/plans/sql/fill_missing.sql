-- needs: edges, labels
SELECT e.recommendation_date, e.seed_video_id, e.rank, e.seed_channel_id,
  l.political_leaning AS seed_political_leaning
FROM edges e
LEFT JOIN labels l ON l.related_date = e.recommendation_date AND l.channel_id = e.seed_channel_id
