-- needs: stats
SELECT * FROM stats
