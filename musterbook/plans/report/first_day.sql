-- The first day of the reporting period.
SELECT DATE '2026-01-01' AS day
