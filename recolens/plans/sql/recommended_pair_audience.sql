-- needs: edges, co_audience
, needed AS (
  SELECT DISTINCT recommendation_date AS d, seed_channel_id AS c1, recommended_channel_id AS c2 FROM edges
  WHERE seed_channel_id IS NOT NULL AND recommended_channel_id IS NOT NULL
), triples AS (
  SELECT d, c1, c2 FROM needed UNION SELECT d, c1, c1 FROM needed UNION SELECT d, c2, c2 FROM needed
)
SELECT a.creation_date, a.channel_1, a.channel_2, a.common_users_count
FROM co_audience a JOIN triples t ON t.d = a.creation_date AND t.c1 = a.channel_1 AND t.c2 = a.channel_2
