-- When the first present card of each employee, facility and day arrived, and when that day's refresh ran.
-- uses: card_assignments
SELECT fecha, facility_id, employee_id, min(loaded_at) AS arrival, (fecha + 1) + TIME '12:00:00' AS deadline
FROM card_assignments
WHERE (deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-04-01 12:00:00')
  AND employee_id IS NOT NULL AND facility_id IS NOT NULL
GROUP BY ALL
