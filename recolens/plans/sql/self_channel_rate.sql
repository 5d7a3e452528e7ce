-- needs: edges
SELECT recommendation_date, CAST(count(*) AS BIGINT) AS edges,
  CAST(count(*) FILTER (WHERE seed_channel_id = recommended_channel_id) AS BIGINT) AS same_channel_edges,
  CAST(count(*) FILTER (WHERE seed_channel_id = recommended_channel_id) AS DOUBLE) / count(*) AS same_channel_share
FROM edges WHERE seed_channel_id IS NOT NULL AND recommended_channel_id IS NOT NULL
GROUP BY 1
