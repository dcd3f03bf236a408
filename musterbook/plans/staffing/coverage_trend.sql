-- uses: coverage_gaps, period_days
WITH series AS (
    SELECT facility_id, fecha, coalesce(requested, 0) AS requested, coalesce(present, 0) AS present
    FROM (SELECT DISTINCT facility_id, fecha FROM dashboard_facility, period_days)
    LEFT JOIN coverage_gaps USING (facility_id, fecha)
)
SELECT d.facility_id, d.fecha, d.requested, d.present,
       (sum(w.requested) FILTER (w.fecha > d.fecha - 7))::BIGINT AS requested_7d,
       (sum(w.present) FILTER (w.fecha > d.fecha - 7))::BIGINT AS present_7d,
       CASE WHEN requested_7d > 0 THEN present_7d / requested_7d END AS coverage_7d,
       d.present - any_value(w.present) FILTER (w.fecha = d.fecha - 7) AS present_change
FROM series d
JOIN series w ON w.facility_id = d.facility_id AND w.fecha BETWEEN d.fecha - 7 AND d.fecha
GROUP BY d.facility_id, d.fecha, d.requested, d.present
