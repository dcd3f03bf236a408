-- The days of the reporting period.
-- uses: first_day
SELECT CAST(day AS DATE) AS fecha
FROM generate_series((FROM first_day), DATE '2026-03-31', INTERVAL 1 DAY) AS days(day)
