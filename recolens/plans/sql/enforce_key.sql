SELECT related_date, related_channel_id, graph_channel_id, count(*) AS row_count
FROM channel_relations
WHERE related_date IS NOT NULL AND related_channel_id IS NOT NULL AND graph_channel_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
