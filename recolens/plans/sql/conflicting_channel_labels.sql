-- needs: leaning
SELECT related_date, channel_id,
  CAST(count(*) FILTER (WHERE political_leaning = 'LEFT') AS BIGINT) AS left_rows,
  CAST(count(*) FILTER (WHERE political_leaning = 'RIGHT') AS BIGINT) AS right_rows
FROM leaning WHERE channel_id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE political_leaning = 'LEFT') > 0 AND count(*) FILTER (WHERE political_leaning = 'RIGHT') > 0
