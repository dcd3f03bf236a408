-- uses: snapshot_rows, dated_rows
WITH gaps AS (
    SELECT dashboard_id, fecha + 1 AS gap_start,
           lead(fecha) OVER (PARTITION BY dashboard_id ORDER BY fecha) - 1 AS gap_end
    FROM (SELECT DISTINCT dashboard_id, fecha FROM snapshot_rows WHERE file_name = 'data.json')
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS gap_days,
       (SELECT count(DISTINCT fecha) FROM dated_rows r
        WHERE r.dashboard_id = gaps.dashboard_id AND fecha BETWEEN gap_start AND gap_end)::INTEGER AS recoverable_days
FROM gaps
WHERE gap_start <= gap_end
