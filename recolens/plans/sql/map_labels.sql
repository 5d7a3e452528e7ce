SELECT related_date, related_channel_id, graph_channel_id, relationship,
  CASE relationship WHEN 'IDENTITY' THEN 'RIGHT' WHEN 'KINSHIP' THEN 'RIGHT' ELSE 'LEFT' END AS political_leaning
FROM channel_relations
