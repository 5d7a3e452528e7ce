-- needs: edges
SELECT recommendation_date, category_seed, category_recommended, CAST(count(*) AS BIGINT) AS edge_count
FROM edges GROUP BY 1, 2, 3
