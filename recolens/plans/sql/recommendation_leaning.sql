-- needs: dataset
SELECT recommendation_date, seed_video_id, rank, seed_political_leaning, recommended_political_leaning FROM dataset
