-- needs: edges, labels
SELECT e.recommendation_date, e.rank, sl.political_leaning AS seed_political_leaning,
  rl.political_leaning AS recommended_political_leaning, CAST(count(*) AS BIGINT) AS edge_count
FROM edges e
LEFT JOIN labels sl ON sl.related_date = e.recommendation_date AND sl.channel_id = e.seed_channel_id
LEFT JOIN labels rl ON rl.related_date = e.recommendation_date AND rl.channel_id = e.recommended_channel_id
GROUP BY 1, 2, 3, 4
