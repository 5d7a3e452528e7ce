-- needs: co_audience
SELECT a.creation_date, a.channel_1, a.channel_2, a.common_users_count AS common_users,
  d1.common_users_count AS users_1, d2.common_users_count AS users_2,
  a.common_users_count / (d1.common_users_count + d2.common_users_count - a.common_users_count) AS jaccard
FROM co_audience a
JOIN co_audience d1 ON d1.creation_date = a.creation_date AND d1.channel_1 = a.channel_1 AND d1.channel_2 = a.channel_1
JOIN co_audience d2 ON d2.creation_date = a.creation_date AND d2.channel_1 = a.channel_2 AND d2.channel_2 = a.channel_2
WHERE a.channel_1 < a.channel_2
