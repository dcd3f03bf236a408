-- The report's rows under each dashboard that shows their facility.
-- uses: coverage_report
SELECT dashboard_id, coverage_report.*
FROM coverage_report
JOIN (SELECT DISTINCT * FROM dashboard_facility) USING (facility_id)
