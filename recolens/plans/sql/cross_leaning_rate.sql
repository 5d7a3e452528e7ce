-- needs: edges, labels
SELECT e.recommendation_date, count(*) AS labelled_edges,
  CAST(sum(CASE WHEN sl.political_leaning <> rl.political_leaning THEN 1 ELSE 0 END) AS BIGINT) AS cross_edges,
  CAST(sum(CASE WHEN sl.political_leaning = 'LEFT' AND rl.political_leaning = 'RIGHT' THEN 1 ELSE 0 END) AS BIGINT) AS left_to_right_edges,
  CAST(sum(CASE WHEN sl.political_leaning = 'RIGHT' AND rl.political_leaning = 'LEFT' THEN 1 ELSE 0 END) AS BIGINT) AS right_to_left_edges,
  CAST(sum(CASE WHEN sl.political_leaning <> rl.political_leaning THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS cross_share
FROM edges e
JOIN labels sl ON sl.related_date = e.recommendation_date AND sl.channel_id = e.seed_channel_id
JOIN labels rl ON rl.related_date = e.recommendation_date AND rl.channel_id = e.recommended_channel_id
GROUP BY 1
