SELECT related_date, related_channel_id, relationship
FROM channel_relations
WHERE related_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
  AND graph_channel_id = 'UCo0Z_DPFbTZAbuMzMXgduhE'
  AND relationship IN ('IDENTITY', 'KINSHIP', 'OPPOSITION')
  AND related_channel_id IS NOT NULL
