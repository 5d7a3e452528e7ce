-- needs: labels
, ordered AS (
  SELECT related_date, channel_id, political_leaning,
    lag(related_date) OVER (PARTITION BY channel_id ORDER BY related_date) AS previous_date,
    lag(political_leaning) OVER (PARTITION BY channel_id ORDER BY related_date) AS previous_leaning
  FROM labels
)
SELECT related_date, channel_id, previous_date, previous_leaning, political_leaning
FROM ordered WHERE previous_leaning IS NOT NULL AND previous_leaning <> political_leaning
