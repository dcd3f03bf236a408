-- A streak starts on a short day that follows none; every short day belongs to the latest start.
-- uses: coverage_gaps
WITH short AS (FROM coverage_gaps WHERE shortfall > 0),
starts AS (
    SELECT facility_id, fecha AS first_day FROM short EXCEPT SELECT facility_id, fecha + 1 FROM short
)
SELECT short.facility_id, first_day, max(fecha) AS last_day, count(*)::INTEGER AS streak_days,
       sum(shortfall)::BIGINT AS total_shortfall, first(fecha ORDER BY shortfall DESC, fecha) AS worst_day
FROM short
ASOF JOIN starts ON starts.facility_id = short.facility_id AND fecha >= first_day
GROUP BY ALL
