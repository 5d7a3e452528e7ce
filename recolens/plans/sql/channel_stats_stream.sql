-- needs: enhanced
SELECT * FROM enhanced
