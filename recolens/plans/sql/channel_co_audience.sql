-- needs: co_audience
SELECT creation_date, channel_1, channel_2, common_users_count FROM co_audience
