SELECT v.id AS video_id, v.snippet.categoryId AS category_id, c.title AS category_title
FROM videos v JOIN categories c ON c.id = coalesce(v.snippet.categoryId, 'NULL')
