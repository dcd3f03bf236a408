-- uses: paired_punches
SELECT facility_id, fecha, count(DISTINCT employee_id) FILTER (left_at IS NOT NULL) AS employees,
       count(left_at) AS stints, count(*) - 2 * count(left_at) AS unpaired_punches,
       coalesce(sum(epoch_us(left_at) - epoch_us(punched_at)), 0)::DOUBLE / 3600000000 AS worked_hours
FROM paired_punches
GROUP BY ALL
