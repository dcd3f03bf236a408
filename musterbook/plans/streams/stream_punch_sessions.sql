WITH times AS (
    SELECT DISTINCT employee_id, punch.punched_at
    FROM (SELECT employee_id, unnest(punches) AS punch FROM timecard WHERE is_deleted IS NOT TRUE)
    WHERE employee_id IS NOT NULL AND punch.punched_at IS NOT NULL
), starts AS (
    SELECT employee_id, punched_at AS first_punch
    FROM times
    QUALIFY (punched_at <= lag(punched_at) OVER (PARTITION BY employee_id ORDER BY punched_at) + INTERVAL 11 HOUR)
            IS NOT TRUE
)
SELECT times.employee_id, first_punch, max(punched_at) AS last_punch, count(*) AS punches
FROM times
ASOF JOIN starts ON starts.employee_id = times.employee_id AND punched_at >= first_punch
GROUP BY ALL
