-- uses: feed_verdicts
SELECT * FROM feed_verdicts WHERE verdict <> 'accepted'
