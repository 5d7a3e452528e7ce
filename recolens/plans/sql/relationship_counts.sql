SELECT related_date, graph_channel_id AS anchor_id, relationship, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT related_channel_id) AS BIGINT) AS channel_count
FROM channel_relations GROUP BY 1, 2, 3
