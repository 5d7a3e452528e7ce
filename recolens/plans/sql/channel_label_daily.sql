-- needs: labels
SELECT related_date, channel_id, political_leaning, CAST(label_rows AS BIGINT) AS label_rows FROM labels
