-- uses: key_insights
SELECT * FROM key_insights
