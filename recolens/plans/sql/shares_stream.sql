-- needs: shares
SELECT user_id, channel_id, creation_date FROM shares
