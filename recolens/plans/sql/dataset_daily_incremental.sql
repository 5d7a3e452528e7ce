-- needs: dataset
SELECT * FROM dataset
