-- uses: coverage_as_seen, coverage_report
WITH first_load AS (
    SELECT * EXCLUDE (run_day), false AS refreshed FROM coverage_as_seen WHERE run_day = DATE '2026-03-25'
), restated AS (
    SELECT *, true AS refreshed
    FROM coverage_report
    WHERE fecha >= (SELECT coalesce(max(fecha), DATE '2026-01-01') - 6 FROM first_load)
)
FROM restated
UNION ALL
FROM first_load WHERE fecha NOT IN (SELECT fecha FROM restated)
