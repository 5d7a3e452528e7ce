calendar AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2019-10-20', DATE '2020-02-21', INTERVAL 1 DAY) t(d)
)
