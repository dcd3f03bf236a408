-- The distinct usable punches of each employee, facility and card day; left_at is set where one opens a stint.
-- uses: flat_cards
WITH usable AS (
    SELECT DISTINCT employee_id, facility_id, fecha, punch.punched_at, punch.direction
    FROM (SELECT *, unnest(punches) AS punch FROM flat_cards)
    WHERE absence_id IS NULL AND NOT is_deleted AND employee_id IS NOT NULL AND facility_id IS NOT NULL
      AND fecha BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
      AND punch.punched_at IS NOT NULL AND punch.direction IN ('IN', 'OUT')
)
SELECT *, CASE WHEN direction = 'IN' AND lead(direction) OVER in_order = 'OUT'
               THEN lead(punched_at) OVER in_order END AS left_at
FROM usable
WINDOW in_order AS (PARTITION BY employee_id, facility_id, fecha ORDER BY punched_at, direction DESC)
