-- needs: dataset
SELECT recommendation_date, CAST(count(*) AS BIGINT) AS edge_rows,
  CAST(count(seed_user_count) AS BIGINT) AS seed_users, CAST(count(recommended_user_count) AS BIGINT) AS recommended_users,
  CAST(count(common_user_count) AS BIGINT) AS common_users,
  CAST(count(seed_political_leaning) AS BIGINT) AS seed_leaning,
  CAST(count(recommended_political_leaning) AS BIGINT) AS recommended_leaning,
  CAST(count(seed_view_count) AS BIGINT) AS seed_stats, CAST(count(recommended_view_count) AS BIGINT) AS recommended_stats
FROM dataset GROUP BY 1
