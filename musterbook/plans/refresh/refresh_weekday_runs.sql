-- A run's mark is the last day that any run before it could see.
-- uses: coverage_as_seen
WITH runs AS (FROM coverage_as_seen WHERE run_day >= DATE '2026-03-26')
FROM runs r
WHERE fecha > (SELECT coalesce(max(fecha), DATE '2026-01-01') FROM runs earlier WHERE earlier.run_day < r.run_day)
