-- needs: dataset
SELECT recommendation_date, seed_political_leaning, recommended_political_leaning, CAST(count(*) AS BIGINT) AS edge_count
FROM dataset GROUP BY 1, 2, 3
