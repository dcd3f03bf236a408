-- uses: flat_cards
WITH dead AS (
    SELECT id FROM employee_schedule
    EXCEPT
    SELECT id FROM employee_schedule
    WHERE is_deleted IS NOT TRUE AND (deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-04-01 12:00:00')
), judged AS (
    SELECT fecha, employee_id,
           CASE WHEN applied_for IS NULL THEN 'no_day'
                WHEN is_deleted THEN 'deleted'
                WHEN absence_id IS NOT NULL THEN 'absence'
                WHEN assignment_id IN (FROM dead) THEN 'assignment_deleted'
                WHEN facility_id IS NULL THEN 'no_facility'
                WHEN facility_id NOT IN (SELECT facility_id FROM dashboard_facility) THEN 'unlisted'
                WHEN employee_id IS NULL THEN 'no_employee'
                ELSE 'counted' END AS outcome
    FROM flat_cards
)
SELECT fecha, outcome, count(*) AS card_rows, count(DISTINCT employee_id) AS employees
FROM judged
GROUP BY ALL
