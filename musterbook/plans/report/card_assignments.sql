-- The period's cards that are neither absences nor deleted, once for each row of their assignment that isn't
-- flagged as deleted. Whether that row's deleted_at has passed is left open.
-- uses: flat_cards, first_day
SELECT timecard_id, employee_id, fecha, facility_id, a.type AS tipo_contratacion, a.provider_id,
       CASE WHEN assignment_id IS NULL THEN 'no_shift'
            WHEN a.provider_id IS NOT NULL THEN 'shift_provider'
            ELSE 'shift_no_provider' END AS presence_class,
       loaded_at, a.deleted_at
FROM flat_cards c
LEFT JOIN employee_schedule a ON a.id = c.assignment_id
WHERE fecha BETWEEN (FROM first_day) AND DATE '2026-03-31'
  AND absence_id IS NULL AND NOT c.is_deleted AND a.is_deleted IS NOT TRUE
