-- However the cards are cut into batches, the stream ends where the batch job does.
-- uses: presence
FROM presence
