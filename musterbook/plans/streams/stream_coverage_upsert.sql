-- However bookings and cards are cut into batches, the stream ends where the batch job does.
-- uses: coverage_report
FROM coverage_report
