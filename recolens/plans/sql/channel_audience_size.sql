-- needs: shares, calendar
SELECT c.d AS creation_date, s.channel_id, CAST(count(DISTINCT s.user_id) AS BIGINT) AS user_count
FROM calendar c JOIN shares s ON s.creation_date BETWEEN c.d - 59 AND c.d
WHERE s.user_id IS NOT NULL
GROUP BY 1, 2
