leaning AS (
  SELECT related_date, related_channel_id AS channel_id,
    CASE relationship WHEN 'IDENTITY' THEN 'RIGHT' WHEN 'KINSHIP' THEN 'RIGHT' ELSE 'LEFT' END AS political_leaning
  FROM channel_relations
  WHERE related_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
    AND graph_channel_id = 'UCo0Z_DPFbTZAbuMzMXgduhE'
    AND relationship IN ('IDENTITY', 'KINSHIP', 'OPPOSITION')
)
