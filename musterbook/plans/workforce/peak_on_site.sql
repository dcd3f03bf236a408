-- A day's count can only peak at midnight or when someone enters, so people are counted at each of these instants.
-- uses: paired_punches, period_days
WITH stints AS (FROM paired_punches WHERE left_at IS NOT NULL),
instants AS (
    SELECT facility_id, punched_at AS instant FROM stints
    UNION
    SELECT facility_id, fecha::TIMESTAMP FROM (SELECT DISTINCT facility_id FROM stints), period_days
), counts AS (
    SELECT facility_id, instant, count(DISTINCT employee_id) AS on_site
    FROM instants
    JOIN stints USING (facility_id)
    WHERE punched_at <= instant AND instant < left_at AND instant::DATE IN (FROM period_days)
    GROUP BY ALL
)
SELECT facility_id, instant::DATE AS fecha, max(on_site) AS peak,
       first(instant ORDER BY on_site DESC, instant) AS peak_at
FROM counts
GROUP BY ALL
