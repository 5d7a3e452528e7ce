-- needs: leaning
SELECT related_date, channel_id, political_leaning FROM leaning
