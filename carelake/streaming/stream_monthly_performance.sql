-- uses: monthly_performance
SELECT * FROM monthly_performance
