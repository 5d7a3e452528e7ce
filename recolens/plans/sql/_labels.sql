-- needs: leaning
labels AS (
  SELECT related_date, channel_id, min(political_leaning) AS political_leaning, count(*) AS label_rows
  FROM leaning WHERE channel_id IS NOT NULL GROUP BY 1, 2
)
