SELECT related_date, graph_channel_id AS anchor_id, related_channel_id AS channel_id,
  CASE WHEN bool_or(relationship = 'OPPOSITION') THEN 'LEFT' ELSE 'RIGHT' END AS political_leaning
FROM channel_relations
WHERE related_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
  AND related_channel_id IS NOT NULL AND relationship IN ('IDENTITY', 'KINSHIP', 'OPPOSITION')
GROUP BY 1, 2, 3
