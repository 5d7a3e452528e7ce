-- needs: dataset
SELECT recommendation_date, seed_video_id, rank, seed_user_count, recommended_user_count, common_user_count FROM dataset
