-- needs: shares
SELECT creation_date, channel_id, CAST(count(DISTINCT user_id) AS BIGINT) AS user_count
FROM shares WHERE user_id IS NOT NULL GROUP BY 1, 2
