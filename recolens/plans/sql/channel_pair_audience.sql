-- needs: shares
, pair_shares AS (
  SELECT * FROM shares WHERE user_id IS NOT NULL AND creation_date BETWEEN DATE '2019-12-23' AND DATE '2020-02-20'
)
SELECT DATE '2020-02-20' AS creation_date, a.channel_id AS channel_1, b.channel_id AS channel_2,
  CAST(count(DISTINCT a.user_id) AS BIGINT) AS common_users_count
FROM pair_shares a JOIN pair_shares b ON a.user_id = b.user_id
GROUP BY 2, 3
