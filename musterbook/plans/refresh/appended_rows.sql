-- The rows that the truncate_append refresh computes.
-- uses: append_marks, coverage_report_active
SELECT dashboard_id, coverage_report_active.*
FROM coverage_report_active
JOIN (SELECT DISTINCT * FROM dashboard_facility) USING (facility_id)
JOIN append_marks USING (dashboard_id)
WHERE fecha > mark AND fecha >= DATE '2026-01-01'
