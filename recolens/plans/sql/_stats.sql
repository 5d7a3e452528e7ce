-- needs: enhanced
stats AS (
  SELECT * FROM enhanced WHERE creation_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
)
